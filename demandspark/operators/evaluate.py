"""Forecast evaluation: baselines, error scores, scenarios and report slices.

Predictions always travel with their keys (date, store, item), so scores are
joins and aggregates, never position-aligned arrays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import safe_div
from demandspark.operators.features import test_rows, train_rows

KEYS = ["date", "store", "item"]


def mean_baseline(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every test row predicted by the mean of non-NULL training sales."""
    const = train_rows(panel, cutoff).agg(F.avg("sales")).first()[0]
    return (test_rows(panel, cutoff)
            .select("date", "store", "item", F.col("sales").alias("actual"),
                    F.lit(const).cast("double").alias("predicted"))
            .withColumn("residual", F.col("actual") - F.col("predicted")))


def seasonal_naive(panel: DataFrame, cutoff: dt.date, horizon: int = 93, season: int = 7) -> DataFrame:
    """Repeat each series' last ``season`` non-NULL training values.

    Only the last ``season`` values of a series are gathered (a top-k per
    group), so no series is ever collected whole.  A series with fewer values
    repeats its last one.
    """
    train = train_rows(panel, cutoff).where(F.col("sales").isNotNull())
    w = Window.partitionBy("store", "item").orderBy(F.col("date").desc())
    last = (train.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= season)
            .groupBy("store", "item")
            .agg(F.array_sort(F.collect_list(F.struct("date", "sales"))).alias("_v")))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    vals = F.col("_v")
    n = F.size(vals)
    pred = F.when(n >= season, F.element_at(vals, ((F.col("h") - 1) % season) + 1)["sales"]) \
        .otherwise(F.element_at(vals, -1)["sales"])
    return (last.select("store", "item", "_v", h)
            .select(F.date_add(F.lit(cutoff), F.col("h") - 1).alias("date"), "store", "item",
                    F.col("h").cast("int").alias("h"), pred.cast("double").alias("predicted")))


def actual_vs_predicted(panel: DataFrame, predictions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Test rows with non-NULL sales that have a prediction, with the residual."""
    actual = test_rows(panel, cutoff).where(F.col("sales").isNotNull())
    return (actual.join(predictions.select(*KEYS, "predicted"), KEYS, "inner")
            .select(*KEYS, F.col("sales").alias("actual"), "predicted",
                    (F.col("sales") - F.col("predicted")).alias("residual")))


def regression_metrics(avp: DataFrame, model: str) -> DataFrame:
    """MAE, MSE, RMSE, MAPE (skipping zero actuals) and R² in one aggregate."""
    err = F.col("actual") - F.col("predicted")
    agg = avp.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        (F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))) * 100).alias("mape"),
        F.sum(err * err).alias("_sse"), (F.var_pop("actual") * F.count("actual")).alias("_sst"))
    return agg.select(F.lit(model).alias("model"), "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape",
                      (F.lit(1.0) - safe_div(F.col("_sse"), F.col("_sst"))).alias("r2"))


def smape_score(avp: DataFrame) -> DataFrame:
    """sMAPE overall and per series; 0/0 scores 0."""
    a, p = F.col("actual"), F.col("predicted")
    den = F.abs(a) + F.abs(p)
    scored = avp.withColumn("_s", F.when(den == 0, F.lit(0.0)).otherwise(200.0 * F.abs(p - a) / den))
    overall = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("_s").alias("smape")) \
        .select(F.lit("all").alias("level"), F.lit(None).cast("int").alias("store"),
                F.lit(None).cast("int").alias("item"), "n", "smape")
    per = scored.groupBy("store", "item").agg(F.count(F.lit(1)).alias("n"), F.avg("_s").alias("smape")) \
        .select(F.lit("series").alias("level"), "store", "item", "n", "smape")
    return overall.unionByName(per)


def seasonal_scale(train: DataFrame, season: int = 7) -> DataFrame:
    """Per series: mean |v[t] − v[t − season]| over its non-NULL values in date
    order, and the number of those values."""
    w = Window.partitionBy("store", "item").orderBy("date")
    v = train.where(F.col("sales").isNotNull())
    return (v.withColumn("_d", F.abs(F.col("sales") - F.lag("sales", season).over(w)))
            .groupBy("store", "item")
            .agg(F.avg("_d").alias("scale"), F.count(F.lit(1)).alias("_n")))


def mase(panel: DataFrame, avp: DataFrame, cutoff: dt.date, season: int = 7) -> DataFrame:
    """Forecast MAE over the in-sample seasonal naive error, per series."""
    scale = seasonal_scale(train_rows(panel, cutoff), season)
    mae = avp.groupBy("store", "item").agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"))
    out = scale.join(mae, ["store", "item"], "left")
    ok = (F.col("_n") > season) & F.col("mae").isNotNull() & (F.col("scale") != 0)
    return out.select("store", "item", "mae", "scale", F.when(ok, F.col("mae") / F.col("scale")).alias("mase"))


def sales_scenarios(avp: DataFrame) -> DataFrame:
    """Totals, daily means and best/worst cases from the daily error.

    Daily sums are taken per level and date first, then per level; every value
    is rounded half to even.
    """
    days = avp.select("date").distinct().count()
    base = avp.groupBy("store", "item", "date").agg(F.sum("actual").alias("a"), F.sum("predicted").alias("p"))

    def level(name: str, keys: list[str], per_row_mean: bool) -> DataFrame:
        daily = base.groupBy(*keys, "date").agg(F.sum("a").alias("a"), F.sum("p").alias("p"),
                                                 F.count(F.lit(1)).alias("r"))
        agg = daily.groupBy(*keys).agg(F.sum("p").alias("total"), F.avg(F.abs(F.col("a") - F.col("p"))).alias("mae"),
                                       F.sum("r").alias("rows"))
        mean = F.col("total") / F.col("rows") if per_row_mean else F.col("total") / F.lit(days)
        cols = {"store": F.col("store") if "store" in keys else F.lit(None).cast("int"),
                "item": F.col("item") if "item" in keys else F.lit(None).cast("int")}
        return agg.select(F.lit(name).alias("level"), cols["store"].alias("store"), cols["item"].alias("item"),
                          F.col("total"), mean.alias("daily_mean"), F.col("mae").alias("daily_mae"))

    out = level("all", [], False).unionByName(level("store", ["store"], False)) \
        .unionByName(level("store_item", ["store", "item"], True))
    t, m, e = F.col("total"), F.col("daily_mean"), F.col("daily_mae")
    return out.select("level", "store", "item", F.bround(t, 0).alias("total"), F.bround(m, 0).alias("daily_mean"),
                      F.bround(e, 0).alias("daily_mae"), F.bround(m - e, 0).alias("worst_daily"),
                      F.bround(m + e, 0).alias("best_daily"), F.bround(t - e * days, 0).alias("worst_total"),
                      F.bround(t + e * days, 0).alias("best_total"))


def top_bottom_k(scenarios: DataFrame, k: int = 3) -> DataFrame:
    """The k highest and lowest totals for the 'store' and 'store_item' levels.

    Each side is an ordered limit (each task keeps only its k best rows).
    """
    parts = []
    for lvl in ("store", "store_item"):
        rows = scenarios.where(F.col("level") == lvl)
        for side, order in (("top", [F.col("total").desc(), F.col("daily_mean").desc()]),
                            ("bottom", [F.col("total").asc(), F.col("daily_mean").asc()])):
            ordering = [*order, F.col("store").asc_nulls_first(), F.col("item").asc_nulls_first()]
            top = rows.orderBy(*ordering).limit(k)
            w = Window.orderBy(*ordering)
            parts.append(top.select(F.lit(lvl).alias("level"), F.lit(side).alias("side"),
                                    F.row_number().over(w).cast("int").alias("rank"),
                                    "store", "item", "total", "daily_mean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seeded_sample(df: DataFrame, n: int = 15, seed: int = 42, keys=KEYS) -> DataFrame:
    """A repeatable sample: the n rows with the smallest seeded hash of their key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.orderBy(h, *keys).limit(n)


def recent_slice(panel: DataFrame, cutoff: dt.date, days: int = 200) -> DataFrame:
    """Training rows of the ``days`` latest distinct training dates."""
    train = train_rows(panel, cutoff)
    latest = train.select("date").distinct().orderBy(F.col("date").desc()).limit(days)
    return train.join(F.broadcast(latest), "date", "left_semi").select("date", "store", "item", "sales")


def ordered_head(panel: DataFrame, n: int = 10) -> DataFrame:
    """First n rows by store, item and date."""
    return panel.orderBy("store", "item", "date").limit(n).select("date", "store", "item", "sales")


def cv_folds(panel: DataFrame, n_splits: int = 5, test_size: int = 93, gap: int = 7) -> DataFrame:
    """Expanding-window folds on distinct dates.

    Dates are numbered by a window over the distinct dates (bounded by the
    calendar, not by the rows); fold bounds are index arithmetic joined back
    to the dates.
    """
    spark = panel.sparkSession
    dates = panel.select("date").distinct()
    indexed = dates.withColumn("idx", (F.row_number().over(Window.orderBy("date")) - 1).cast("int"))
    n = dates.count()
    rows = []
    for k in range(n_splits):
        vs = n - (n_splits - k) * test_size
        te = vs - gap - 1
        if te < 0:
            continue
        rows.append((k, 0, te, vs, vs + test_size - 1))
    schema = "fold int, train_start_idx int, train_end_idx int, valid_start_idx int, valid_end_idx int"
    folds = spark.createDataFrame(rows, schema)

    def at(col: str, name: str) -> DataFrame:
        return indexed.select(F.col("idx").alias(col), F.col("date").alias(name))

    out = folds
    for col, name in (("train_start_idx", "train_start"), ("train_end_idx", "train_end"),
                      ("valid_start_idx", "valid_start"), ("valid_end_idx", "valid_end")):
        out = out.join(F.broadcast(at(col, name)), col, "left")
    return out.select("fold", "train_start_idx", "train_end_idx", "valid_start_idx", "valid_end_idx",
                      "train_start", "train_end", "valid_start", "valid_end")
