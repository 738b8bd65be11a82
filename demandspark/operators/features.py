"""Daily panel features for the learned forecast.

The panel has one row per (date, store, item).  Time positions are calendar
days (``unix_date``), so a missing day is a gap, never a zero.  Every
per-series feature uses one partitioning (store, item): Spark sorts each
series once for all of them.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from demandspark.functions import iso_week, weekday_mon0

REQUIRED_COLUMNS = ("date", "store", "item", "sales")
SERIES = ["store", "item"]
DAILY_LAGS = (91, 98, 105, 112, 119, 126, 182, 364, 546, 728)
ROLL_WINDOWS = (365, 546, 730)
EWM_ALPHAS = ((0.95, "095"), (0.9, "09"), (0.8, "08"), (0.7, "07"), (0.5, "05"))
DAY = "_day"
PARTITION_ROWS = 100_000


def require_columns(columns: list[str], required=REQUIRED_COLUMNS) -> None:
    """Fail with a clear message naming every missing required column."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"daily sales input lacks required columns: {', '.join(missing)}")


def load_daily_sales(raw: DataFrame) -> DataFrame:
    """Typed daily panel: parse dates, cast keys, collapse exact repeats.

    Rows are clustered on the series key first, so the de-duplication and any
    later per-series window run without another shuffle.  The number of
    partitions follows the number of rows: stored panels are so small that
    Spark, going by bytes, would sort millions of rows in one task.
    """
    require_columns(raw.columns)
    typed = raw.select(F.try_to_date(F.col("date").cast("string"), "yyyy-MM-dd").alias("date"),
                       F.col("store").cast("int").alias("store"), F.col("item").cast("int").alias("item"),
                       F.col("sales").cast("double").alias("sales"))
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / PARTITION_ROWS))
    return typed.repartition(parts, *SERIES).dropDuplicates(["date", "store", "item", "sales"])


def calendar_features(panel: DataFrame, weekend_days: tuple[int, ...] = (4, 5, 6)) -> DataFrame:
    """Calendar attributes from each row's own date (weekday Monday 0).

    ``weekend_days`` uses Monday 0 numbering; the learned forecast counts
    Friday, Saturday and Sunday as weekend.
    """
    d = F.col("date")
    return panel.select(
        "*",
        weekday_mon0(d).alias("dayofweek"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.year(d).alias("year"), F.dayofyear(d).alias("dayofyear"), F.dayofmonth(d).alias("dayofmonth"),
        iso_week(d).alias("weekofyear"),
        weekday_mon0(d).isin(*weekend_days).cast("int").alias("is_wknd"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
    )


def log_target(panel: DataFrame, target: str = "sales") -> DataFrame:
    """Replace the target by log(1 + target); invert with ``expm1``."""
    return panel.withColumn(target, F.log1p(target))


def _series_window(keys=SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy(DAY)


def lag_exprs(target: str = "sales", lags=DAILY_LAGS, keys=SERIES) -> list[Column]:
    """Value of the same series exactly n calendar days earlier (NULL if missing)."""
    w = _series_window(keys)
    return [F.first(target).over(w.rangeBetween(-n, -n)).alias(f"{target}_lag_{n}") for n in lags]


def _upto(days: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each of ``last``, how many of the sorted ``days`` are not after it."""
    return np.searchsorted(days, last, side="right")


def _present_days(day: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """The series' days with known values in order, with each day's number of values, sum, sum of
    squares, minimum and maximum (one value a day, unless the input repeats a day)."""
    known = np.flatnonzero(~np.isnan(value) & ~np.isnan(day))
    known = known[np.argsort(day[known], kind="stable")]
    days, first, n = np.unique(day[known], return_index=True, return_counts=True)
    x = value[known]
    if not len(days):
        return days, n, x, x, x, x
    return (days, n, np.add.reduceat(x, first), np.add.reduceat(x * x, first),
            np.minimum.reduceat(x, first), np.maximum.reduceat(x, first))


def _extremes(best: np.ufunc, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``best`` (minimum or maximum) of values[start:end] for every pair of bounds (start < end):
    two spans of a power of two cover each range."""
    out = np.full(len(start), np.nan)
    level = np.frexp(np.maximum(end - start, 1))[1] - 1
    for k in range(level.max(initial=0) + 1):
        at = np.flatnonzero((level == k) & (end > start))
        out[at] = best(values[start[at]], values[end[at] - 2 ** k])
        values = best(values[:-2 ** k], values[2 ** k:])
    return out


def _rolling(day: np.ndarray, present: tuple[np.ndarray, ...], windows, min_periods: int, shift: int) -> list[np.ndarray]:
    """Mean, sample deviation, minimum and maximum over the w days ending at t − shift, each for all
    windows; NaN when fewer than ``min_periods`` values are present."""
    days, *totals, low, high = present
    count, total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in totals)
    stats = []
    end = _upto(days, day - shift)
    for width in windows:
        start = _upto(days, day - shift - width)
        n, s1, s2 = (v[end] - v[start] for v in (count, total, squares))
        var = (s2 - s1 * s1 / n) / (n - 1)
        # What remains of a constant series is rounding of the running sums.
        std = np.sqrt(np.where(var > 1e-12 * s2 / n, var, 0.0))
        columns = s1 / n, std, _extremes(np.minimum, low, start, end), _extremes(np.maximum, high, start, end)
        stats.append([np.where(n >= min_periods, c, np.nan) for c in columns])
    return [c for stat in zip(*stats) for c in stat]


def _weighted(day: np.ndarray, present: tuple[np.ndarray, ...], alphas, lags) -> list[np.ndarray]:
    """The exponential mean at day t − n, for each smoothing factor and lag.

    At a present day m it is Σβ^(m−j)·x_j / Σβ^(m−j) over present days j ≤ m,
    β = 1 − α; between present days it does not change.  Both sums double the
    days they cover until what is left out weighs less than 1e-17.
    """
    days, count, total = present[:3]
    places = [_upto(days, day - n) for n in lags]
    out = []
    for alpha, _ in alphas:
        num, den, span = total.astype(float), count.astype(float), 1
        while span < len(days) and (1.0 - alpha) ** span >= 1e-17:
            decay = (1.0 - alpha) ** (days[span:] - days[:-span])
            num[span:], den[span:] = num[span:] + decay * num[:-span], den[span:] + decay * den[:-span]
            span *= 2
        means = np.concatenate([[np.nan], num / den])
        out += [means[p] for p in places]
    return out


def with_day(panel: DataFrame, date_col: str = "date") -> DataFrame:
    return panel.withColumn(DAY, F.unix_date(F.col(date_col)))


def with_series_statistics(panel: DataFrame, target: str = "sales", windows=(), min_periods: int = 30, shift: int = 1,
                           alphas=(), lags=()) -> DataFrame:
    """``panel`` with the rolling statistics and the weighted means of each series.

    Expects the day number of ``with_day``.  Spark brings the rows of a series
    together, as many as it has days; their columns are then computed at once.
    """
    names = [f"{target}_roll_{s}_{w}" for s in ("mean", "std", "min", "max") for w in windows]
    names += [f"{target}_ewm_w_{a}_lag_{n}" for _, a in alphas for n in lags]
    schema = StructType([*panel.schema, *[StructField(n, DoubleType()) for n in names]])

    def computed(series: pa.Table) -> pa.Table:
        day, value = (series[c].to_numpy().astype(float) for c in (DAY, target))
        present = _present_days(day, value)
        with np.errstate(divide="ignore", invalid="ignore"):
            columns = [*_rolling(day, present, windows, min_periods, shift), *_weighted(day, present, alphas, lags)]
        for name, column in zip(names, columns):
            column[np.isnan(day)] = np.nan
            series = series.append_column(name, pa.array(column, from_pandas=True))
        return series

    return panel.groupBy(*SERIES).applyInArrow(computed, schema)


def lag_features(panel: DataFrame, target: str = "sales", lags=DAILY_LAGS) -> DataFrame:
    """Log target plus its calendar-day lags."""
    df = with_day(log_target(panel, target))
    return df.select(*panel.columns, *lag_exprs(target, lags))


def rolling_features(panel: DataFrame, target: str = "sales", windows=ROLL_WINDOWS, min_periods: int = 30,
                     shift: int = 1) -> DataFrame:
    """Log target plus rolling statistics of the previous days."""
    return with_series_statistics(with_day(log_target(panel, target)), target, windows, min_periods, shift).drop(DAY)


def ewm_features(panel: DataFrame, target: str = "sales", alphas=EWM_ALPHAS, lags=DAILY_LAGS) -> DataFrame:
    """Log target plus exponentially weighted means of the lagged series."""
    return with_series_statistics(with_day(log_target(panel, target)), target, alphas=alphas, lags=lags).drop(DAY)


def daily_features(panel: DataFrame, target: str = "sales", lags=DAILY_LAGS, windows=ROLL_WINDOWS,
                   alphas=EWM_ALPHAS, roll_shift: int = 1, ewm_lags=None, log: bool = True,
                   min_periods: int = 30) -> DataFrame:
    """The full feature table: calendar, lags, rolling and weighted means.

    ``roll_shift`` and ``ewm_lags`` let a forecast keep every feature behind
    its horizon.  All of them share one partitioning and order.
    """
    ewm_lags = lags if ewm_lags is None else ewm_lags
    base = calendar_features(panel)
    if log:
        base = log_target(base, target)
    df = with_day(base).select("*", *lag_exprs(target, lags))
    return with_series_statistics(df, target, windows, min_periods, roll_shift, alphas, ewm_lags).drop(DAY)


def feature_columns(df: DataFrame, keys=("date", "store", "item"), target: str = "sales") -> list[str]:
    return [c for c in df.columns if c not in keys and c != target]


def sequence_windows(panel: DataFrame, lookback: int = 90, horizon: int = 28) -> DataFrame:
    """Supervised windows per series: ``lookback`` days of
    [sales, dow, dom, week, month] ending on day e, and the next ``horizon``
    days' sales.  Only days whose whole span is present and non-NULL qualify.

    The arrays come from bounded range frames, so a series is never gathered
    into one row.
    """
    df = with_day(panel)
    w = _series_window()
    span = w.rangeBetween(-(lookback - 1), horizon)
    d = F.col("date")
    step = F.struct(F.col(DAY).alias("d"), F.array(
        F.col("sales").cast("float"), weekday_mon0(d).cast("float"), F.dayofmonth(d).cast("float"),
        iso_week(d).cast("float"), F.month(d).cast("float")).alias("f"))
    valid = F.count("sales").over(span) == lookback + horizon
    past = F.collect_list(step).over(w.rangeBetween(-(lookback - 1), 0))
    future = F.collect_list(F.struct(F.col(DAY).alias("d"), F.col("sales").cast("float").alias("v"))) \
        .over(w.rangeBetween(1, horizon))
    out = (df.withColumn("_ok", valid)
           .withColumn("_past", past).withColumn("_future", future)
           .where("_ok"))
    return out.select("store", "item", F.col("date").alias("window_end"),
                      F.transform(F.array_sort("_past"), lambda s: s["f"]).alias("x"),
                      F.transform(F.array_sort("_future"), lambda s: s["v"]).alias("y"))


def time_split(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Label rows 'train' (date < cutoff) or 'test' (date >= cutoff)."""
    return panel.withColumn("split", F.when(F.col("date") < F.lit(cutoff), "train").otherwise("test"))


def train_rows(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.where(F.col("date") < F.lit(cutoff))


def test_rows(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.where(F.col("date") >= F.lit(cutoff))


def global_moments(df: DataFrame, col: str = "sales") -> tuple[float | None, float | None]:
    """Mean and population deviation of a column (one aggregate row)."""
    row = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    return row["m"], row["s"]


def standard_scale(panel: DataFrame, mean: float, std: float, col: str = "sales") -> DataFrame:
    """z-score with given constants (std 0 counts as 1)."""
    std = 1.0 if not std else std
    return panel.select("*", ((F.col(col) - F.lit(mean)) / F.lit(std)).alias(f"scaled_{col}"),
                        F.lit(mean).alias("mean"), F.lit(std).alias("std"))


def invert_scale(col: Column, mean: float, std: float) -> Column:
    return col * F.lit(std) + F.lit(mean)


def outlier_rows(panel: DataFrame, cutoff: dt.date, threshold: float = 200.0) -> DataFrame:
    """Training rows above ``threshold`` and every row tied at the maximum."""
    train = train_rows(panel, cutoff).where(F.col("sales").isNotNull())
    top = train.agg(F.max("sales")).first()[0]
    kind = F.when(F.col("sales") == F.lit(top), "max").otherwise("above")
    return (train.where((F.col("sales") > threshold) | (F.col("sales") == F.lit(top)))
            .select("date", "store", "item", "sales", weekday_mon0(F.col("date")).alias("dayofweek"),
                    F.month("date").alias("month"), kind.alias("kind")))
