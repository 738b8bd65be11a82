"""Multi-horizon window model: 90-day windows in, 28 daily values out.

One global ridge regression per horizon step is fitted on the flattened
windows of all series.  All steps are solved from the same sums of products of
inputs and targets, so the windows are read once however many steps there are.
The sums are kept for each block of dates: a backtest refits its models on
growing spans of training dates by adding blocks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandspark.operators import evaluate, features


def input_windows(panel: DataFrame, end: dt.date, lookback: int = 90) -> DataFrame:
    """Per series, the window of ``lookback`` days ending on ``end`` when all are present."""
    span = panel.where(F.col("date").between(F.lit(end - dt.timedelta(days=lookback - 1)), F.lit(end))
                       & F.col("sales").isNotNull())
    d = F.col("date")
    step = F.struct(d.alias("d"), F.array(F.col("sales").cast("float"), features.weekday_mon0(d).cast("float"),
                                          F.dayofmonth(d).cast("float"), features.iso_week(d).cast("float"),
                                          F.month(d).cast("float")).alias("f"))
    agg = span.groupBy("store", "item").agg(F.count(F.lit(1)).alias("_n"), F.collect_list(step).alias("_s"))
    return agg.where(F.col("_n") == lookback).select(
        "store", "item", F.transform(F.array_sort("_s"), lambda s: s["f"]).alias("x"))


def window_sums(windows: DataFrame, block: Column) -> dict[int, np.ndarray]:
    """Sums over each block's windows of all products of (1, inputs, targets).

    A task adds up its own windows and gives one row of each matrix at a time,
    which Spark adds up over the tasks.  What is returned depends on the
    window's size and the number of blocks only.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, own in batch.groupby("block"):
                z = np.stack(own["z"].to_numpy()).astype(np.float64)
                total[key] = total.get(key, 0) + z.T @ z
        for key, sums in total.items():
            yield pd.DataFrame({"block": key, "i": range(len(sums)), "sums": list(sums)})

    flat = F.concat(F.array(F.lit(1.0).cast("float")), F.flatten("x"), F.col("y"))
    rows = (windows.select(block.cast("int").alias("block"), flat.alias("z"))
            .mapInPandas(products, "block int, i int, sums array<double>")
            .groupBy("block", "i").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("block", "i").collect())
    found: dict[int, list[np.ndarray]] = {}
    for r in rows:
        found.setdefault(r.block, []).append(r.sums.toArray())
    return {key: np.stack(sums) for key, sums in found.items()}


@dataclass(frozen=True)
class StepModels:
    """Linear models of all horizon steps: a column of weights and a constant for each."""
    weights: np.ndarray
    constants: np.ndarray


def fit_steps(sums: np.ndarray, horizon: int, sales_std: float, penalty: float = 1.0) -> StepModels:
    """Ridge regressions of all steps from one matrix of ``window_sums``.

    Inputs are standardised, and the penalty is relative to the target's
    spread in units of ``sales_std``, the deviation of all training sales.
    The calendar values repeat across the steps of a window, so the inputs are
    nearly collinear; the penalty keeps the steps stable.  Inputs that never
    change have no weight.
    """
    mean = sums[0] / sums[0, 0]
    covariance = sums / sums[0, 0] - np.outer(mean, mean)
    variance = np.diag(covariance)
    std = np.sqrt(np.where(variance > 1e-10 * (1 + mean**2), variance, 0))
    share = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    correlation = covariance * np.outer(share, share)
    x, y = slice(1, len(sums) - horizon), slice(len(sums) - horizon, None)
    values, vectors = np.linalg.eigh(correlation[x, x])
    added = penalty * (sales_std or 1.0) * share[y]
    # One decomposition serves all steps, each with its own penalty.
    solved = vectors @ ((vectors.T @ correlation[x, y]) / np.maximum(values[:, None] + added, 1e-12))
    weights = solved * share[x, None] * std[y]
    return StepModels(weights, mean[y] - mean[x] @ weights)


def forecast(models: dict[int, StepModels], inputs: DataFrame) -> DataFrame:
    """(split, store, item, h, date, predicted) from one input window per series
    and split; ``start`` is the first day forecast."""
    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split, own in batch.groupby("split"):
                model = models[split]
                values = np.stack(own["x"].to_numpy()).astype(np.float64) @ model.weights + model.constants
                h = values.shape[1]
                yield pd.DataFrame({**{c: np.repeat(own[c].to_numpy(), h) for c in ("split", "store", "item", "start")},
                                    "h": np.tile(np.arange(1, h + 1), len(own)), "predicted": values.ravel()})

    return (inputs.where(F.col("split").isin(*models)).select("split", "store", "item", "start", F.flatten("x").alias("x"))
            .mapInPandas(predicted, "split int, store int, item int, start date, h int, predicted double")
            .select("split", "store", "item", "h", F.date_add("start", F.col("h") - 1).alias("date"), "predicted"))


def _inputs(panel: DataFrame, split: int, end: dt.date, lookback: int) -> DataFrame:
    return input_windows(panel, end, lookback).select(
        F.lit(split).alias("split"), "store", "item", F.lit(end + dt.timedelta(days=1)).alias("start"), "x")


def multi_horizon_forecast(panel: DataFrame, cutoff: dt.date, lookback: int = 90, horizon: int = 28) -> DataFrame:
    """Fit on training windows (all targets before ``cutoff``) and forecast the
    ``horizon`` days from each series' window ending on cutoff − 1."""
    train = features.train_rows(panel, cutoff)
    sums = window_sums(features.sequence_windows(train, lookback, horizon), F.lit(0))
    if not sums:
        raise ValueError(f"no series has {lookback + horizon} days in a row before {cutoff}")
    models = {0: fit_steps(sums[0], horizon, features.global_moments(train)[1])}
    pred = forecast(models, _inputs(train, 0, cutoff - dt.timedelta(days=1), lookback))
    actual = panel.select("store", "item", "date", F.col("sales").alias("actual"))
    return pred.join(actual, ["store", "item", "date"], "left").select("store", "item", "h", "date", "actual", "predicted")


def backtest_bounds(n: int, lookback: int, horizon: int, n_splits: int) -> list[tuple[int, int, int, int]]:
    """(split, train_end, test_start, test_end) date indexes of the blocked expanding backtest."""
    start = max(lookback + horizon, n // (n_splits + 1))
    out = []
    for i in range(1, n_splits + 1):
        train_len = start + (i - 1) * horizon
        if train_len + horizon > n:
            break
        out.append((i, train_len - 1, train_len, train_len + horizon - 1))
    return out


def backtest_splits(panel: DataFrame, lookback: int, horizon: int, n_splits: int) -> list[tuple]:
    """(split, train_end, test_start, test_end) dates; distinct dates are numbered
    in Spark and only the boundary dates reach the driver."""
    dates = panel.select("date").distinct()
    n = dates.count()
    bounds = backtest_bounds(n, lookback, horizon, n_splits)
    wanted = sorted({i for b in bounds for i in b[1:]})
    if not wanted:
        return []
    idx = dates.withColumn("idx", F.row_number().over(Window.orderBy("date")) - 1)
    at = {r["idx"]: r["date"] for r in idx.where(F.col("idx").isin(*wanted)).collect()}
    return [(i, at[a], at[b], at[c]) for i, a, b, c in bounds]


def _errors(predicted: str) -> tuple[Column, Column]:
    """Absolute and symmetric percentage error of a row; 0/0 scores 0."""
    a, p = F.col("actual"), F.col(predicted)
    size = F.abs(a) + F.abs(p)
    return F.abs(a - p), F.when(size == 0, F.lit(0.0)).otherwise(200.0 * F.abs(p - a) / size)


def rolling_backtest(panel: DataFrame, lookback: int = 90, horizon: int = 28, n_splits: int = 4, season: int = 7) -> DataFrame:
    """Errors of the window model refitted on each split's training dates, beside
    those of the seasonal naive baseline: one row per split.

    The windows are read once: each belongs to the first split that may learn
    from it, and a split's model comes from the sums of its own and all
    earlier blocks.
    """
    splits = backtest_splits(panel, lookback, horizon, n_splits)
    schema = "split int, train_end date, test_end date"
    table = panel.sparkSession.createDataFrame([(i, train_end, test_end) for i, train_end, _, test_end in splits], schema)
    names = ["mae", "rmse", "smape", "mase", "baseline_mae", "baseline_rmse", "baseline_smape"]
    if not splits:
        return table.select("*", *(F.lit(None).cast("double").alias(n) for n in names))
    known = panel.where(F.col("date") <= F.lit(splits[-1][1]))
    last_day = F.date_add("window_end", horizon)
    first_split = sum(((last_day > F.lit(s[1])).cast("int") for s in splits[1:]), (last_day > F.lit(splits[0][1])).cast("int"))
    sums = window_sums(features.sequence_windows(known, lookback, horizon), first_split)
    upto = lambda s, value: F.when(F.col("date") <= F.lit(s[1]), value)
    spread = known.agg(*(F.stddev_pop(upto(s, F.col("sales"))) for s in splits)).first()
    models, total = {}, 0
    for at, s in enumerate(splits):
        total = total + sums.get(at, 0)
        if np.ndim(total):
            models[s[0]] = fit_steps(total, horizon, spread[at])

    inputs, naive = [], []
    for split, train_end, _, test_end in splits:
        inputs.append(_inputs(known, split, train_end, lookback))
        naive.append(evaluate.seasonal_naive(known, train_end + dt.timedelta(days=1), (test_end - train_end).days, season)
                     .select(F.lit(split).alias("split"), "store", "item", "date", F.col("predicted").alias("naive")))
    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:]))
    series = Window.partitionBy("store", "item").orderBy("date")
    # Seasonal differences look back only, so those of a split's training dates are the same in every split.
    scale = (known.where("sales is not null").withColumn("d", F.abs(F.col("sales") - F.lag("sales", season).over(series)))
             .groupBy("store", "item").agg(F.array(*(F.struct(F.lit(s[0]).alias("split"), F.avg(upto(s, F.col("d"))).alias("scale"))
                                                     for s in splits)).alias("s")).select("store", "item", F.inline("s")))
    keys = ["split", "store", "item"]
    tested = (panel.where("sales is not null").join(F.broadcast(table), F.col("date").between(F.date_add("train_end", 1), F.col("test_end")))
              .select(*keys, "date", F.col("sales").alias("actual"))
              .join(forecast(models, union(inputs)).drop("h"), [*keys, "date"], "left")
              .join(union(naive), [*keys, "date"], "left").join(scale, keys, "left"))
    (error, percent), (base, base_percent) = _errors("predicted"), _errors("naive")
    scores = tested.groupBy("split").agg(
        F.avg(error).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(percent).alias("smape"),
        F.avg(F.when(F.col("scale") != 0, error / F.col("scale"))).alias("mase"), F.avg(base).alias("baseline_mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"), F.avg(base_percent).alias("baseline_smape"))
    return table.join(scores, "split", "left").select("split", "train_end", "test_end", *names)
