"""Profiling of the daily sales panel: the tables behind the usual charts.

Every statistic is one aggregate pass (partial aggregation before the
shuffle); quantiles use Spark's exact ``percentile``, whose buffer holds one
count per distinct value, which stays small for unit sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import iso_week, safe_div, weekday_mon0

NUMERIC_TYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")


def _stack(df: DataFrame, pairs: list[tuple[str, Column]], key: str = "column_name",
           value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``pairs`` of (name, column) into (key, value) rows."""
    arr = F.array(*[F.struct(F.lit(n).alias("k"), c.cast("double").alias("v")) for n, c in pairs])
    keep = keep or []
    return df.select(*keep, F.inline(arr)).withColumnRenamed("k", key).withColumnRenamed("v", value)


def table_summary(raw: DataFrame) -> DataFrame:
    """One row per column: type, counts, numeric statistics or text statistics."""
    parts = []
    n_rows = F.count(F.lit(1))
    for field in raw.schema.fields:
        name, tname = field.name, field.dataType.simpleString()
        c = F.col(name)
        if tname in NUMERIC_TYPES:
            x = c.cast("double")
            agg = raw.agg(n_rows.alias("n_rows"), F.count(c).alias("n_non_null"), F.avg(x).alias("mean"),
                          F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
                          F.percentile(x, 0.25).alias("p25"), F.percentile(x, 0.5).alias("p50"),
                          F.percentile(x, 0.75).alias("p75"), F.max(x).alias("max"))
            parts.append(agg.select(F.lit(name).alias("column_name"), F.lit(tname).alias("data_type"), "*",
                                    F.lit(None).cast("bigint").alias("n_unique"),
                                    F.lit(None).cast("string").alias("top"),
                                    F.lit(None).cast("bigint").alias("freq"), F.lit(None).cast("string").alias("first"),
                                    F.lit(None).cast("string").alias("last")))
        else:
            counts = raw.groupBy(c.cast("string").alias("v")).agg(F.count(F.lit(1)).alias("f"))
            present = F.col("v").isNotNull()
            one = counts.agg(
                F.sum("f").alias("n_rows"), F.sum(F.when(present, F.col("f"))).alias("n_non_null"),
                F.count("v").alias("n_unique"), F.min("v").alias("first"), F.max("v").alias("last"),
                F.min_by(F.when(present, F.struct("v", "f")),
                         F.when(present, F.struct(-F.col("f"), F.col("v")))).alias("_top"))
            parts.append(one.select(
                F.lit(name).alias("column_name"), F.lit(tname).alias("data_type"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.coalesce(F.col("n_non_null"), F.lit(0)).cast("bigint").alias("n_non_null"),
                *[F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "p25", "p50", "p75", "max")],
                F.col("n_unique").cast("bigint").alias("n_unique"), F.col("_top")["v"].alias("top"),
                F.col("_top")["f"].cast("bigint").alias("freq"), "first", "last"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_values(raw: DataFrame) -> DataFrame:
    """Missing (NULL, or NaN for floating columns) count and percent per column that has any."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for field in raw.schema.fields:
        c = F.col(field.name)
        miss = c.isNull()
        if field.dataType.simpleString() in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(field.name))
    one = raw.agg(*aggs)
    long = _stack(one, [(f.name, F.col(f.name)) for f in raw.schema.fields], value="missing", keep=["_n"])
    return (long.where(F.col("missing") > 0)
            .select("column_name", F.col("missing").cast("bigint").alias("missing_count"),
                    (F.col("missing") * 100.0 / F.col("_n")).alias("missing_percent")))


def distinct_counts(panel: DataFrame) -> DataFrame:
    """Distinct non-NULL values per column, and distinct items per store."""
    cols = ["date", "store", "item", "sales"]
    one = panel.agg(*[F.count_distinct(c).alias(c) for c in cols])
    per_col = _stack(one, [(c, F.col(c)) for c in cols], value="n") \
        .select(F.lit("column").alias("scope"), "column_name", F.lit(None).cast("int").alias("store"),
                F.col("n").cast("bigint").alias("n_distinct"))
    per_store = panel.where(F.col("item").isNotNull()).groupBy("store") \
        .agg(F.count_distinct("item").alias("n_distinct")) \
        .select(F.lit("store").alias("scope"), F.lit("item").alias("column_name"), "store", "n_distinct")
    return per_col.unionByName(per_store)


def correlation_matrix(panel: DataFrame, cols=("store", "item", "sales")) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Deviations are taken per pair on its own rows; a constant column or fewer
    than two rows gives NULL instead of an error.
    """
    aggs = []
    names = []
    for a in cols:
        for b in cols:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            ya, yb = F.when(both, xa), F.when(both, xb)
            num = F.covar_pop(ya, yb)
            den = F.stddev_pop(ya) * F.stddev_pop(yb)
            corr = F.when(F.count(ya) >= 2, safe_div(num, den))
            alias = f"{a}__{b}"
            aggs.append(corr.alias(alias))
            names.append((a, b, alias))
    one = panel.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(al).alias("corr"))
                    for a, b, al in names])
    return one.select(F.inline(arr))


def histogram(panel: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins with counts and proportions for store, item, sales and log sales.

    The value range of each series is one aggregate row; values are binned
    and counted with partial aggregation, and empty bins come from a bounded
    ``sequence`` per series.
    """
    series = [("store", F.col("store")), ("item", F.col("item")), ("sales", F.col("sales")),
              ("log_sales", F.log1p(F.col("sales")))]
    long = _stack(panel, series).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"),
                                          F.count(F.lit(1)).alias("total"))
    rng = rng.select("column_name", "total",
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = long.join(F.broadcast(rng), "column_name") \
        .select("column_name", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")),
                                       F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "total", "lo", "width",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    (F.coalesce(F.col("count"), F.lit(0)) / F.col("total")).alias("proportion")))


def _levels(panel: DataFrame, levels: list[tuple[str, Column | None]]) -> DataFrame:
    """Stack rows once per level as (level, group_id, sales)."""
    arr = F.array(*[F.struct(F.lit(n).alias("level"),
                             (g if g is not None else F.lit(None)).cast("int").alias("group_id"))
                    for n, g in levels])
    return panel.where(F.col("sales").isNotNull()).select(F.inline(arr), "sales")


def box_statistics(panel: DataFrame) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts overall, per store and per item.

    Quartiles are one aggregate per group; the fences of every group (a few
    rows per store and item) are broadcast back to the values for the
    whiskers and outlier counts in a second aggregate.  A value lies outside
    the whiskers exactly when it lies outside the fences.
    """
    long = _levels(panel, [("all", None), ("store", F.col("store")), ("item", F.col("item"))]) \
        .withColumn("_g", F.coalesce(F.col("group_id"), F.lit(-1)))
    q = long.groupBy("level", "_g").agg(
        F.first("group_id").alias("group_id"), F.count(F.lit(1)).alias("n"),
        F.percentile("sales", 0.25).alias("q1"), F.percentile("sales", 0.5).alias("median"),
        F.percentile("sales", 0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select("level", "_g", (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    x = F.col("sales")
    w = (long.join(fences, ["level", "_g"], "inner")
         .groupBy("level", "_g")
         .agg(F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
              F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
              F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers")))
    return (q.join(w, ["level", "_g"], "inner")
            .select("level", "group_id", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    F.col("n_outliers").cast("bigint").alias("n_outliers")))


def grouped_statistics(panel: DataFrame) -> DataFrame:
    """Count, sum, mean, median, sample deviation, min and max by store, item and both."""
    arr = F.array(
        F.struct(F.lit("store").alias("level"), F.col("store").alias("s"), F.lit(None).cast("int").alias("i")),
        F.struct(F.lit("item").alias("level"), F.lit(None).cast("int").alias("s"), F.col("item").alias("i")),
        F.struct(F.lit("store_item").alias("level"), F.col("store").alias("s"), F.col("item").alias("i")))
    long = panel.where(F.col("sales").isNotNull()).select(F.inline(arr), "sales")
    return (long.groupBy("level", "s", "i")
            .agg(F.count("sales").alias("count"), F.sum("sales").alias("sum"), F.avg("sales").alias("mean"),
                 F.percentile("sales", 0.5).alias("median"), F.stddev_samp("sales").alias("std"),
                 F.min("sales").alias("min"), F.max("sales").alias("max"))
            .select("level", F.col("s").alias("store"), F.col("i").alias("item"), "count", "sum", "mean", "median",
                    "std", "min", "max"))


def skew_kurtosis(panel: DataFrame) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of sales and log sales; NULL
    when all values are equal."""
    long = _stack(panel, [("sales", F.col("sales")), ("log_sales", F.log1p(F.col("sales")))]) \
        .where(F.col("value").isNotNull())
    m = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("_m"))
    dev = long.join(F.broadcast(m), "column_name").withColumn("_d", F.col("value") - F.col("_m"))
    mom = dev.groupBy("column_name").agg(F.first("n").alias("n"), F.avg(F.pow("_d", 2)).alias("m2"),
                                         F.avg(F.pow("_d", 3)).alias("m3"), F.avg(F.pow("_d", 4)).alias("m4"),
                                         (F.min("value") != F.max("value")).alias("_varies"))
    n, m2, m3, m4 = F.col("n").cast("double"), F.col("m2"), F.col("m3"), F.col("m4")
    g1 = m3 / F.pow(m2, 1.5)
    g2 = m4 / (m2 * m2) - 3
    skew = F.when((F.col("n") >= 3) & F.col("_varies"), g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((F.col("n") >= 4) & F.col("_varies"), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return mom.select("column_name", F.col("n").cast("bigint").alias("n"), skew.alias("skewness"),
                      kurt.alias("kurtosis"))


def monthly_resample(panel: DataFrame) -> DataFrame:
    """Mean of non-NULL sales per calendar month; empty months NULL with count 0."""
    month = F.trunc("date", "month")
    by_month = panel.groupBy(month.alias("month_start")).agg(F.avg("sales").alias("mean_sales"),
                                                            F.count("sales").alias("n_rows"))
    grid = panel.agg(F.min(month).alias("a"), F.max(month).alias("b")) \
        .select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return (grid.join(by_month, "month_start", "left")
            .select("month_start", "mean_sales", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def seasonal_decomposition(monthly: DataFrame, period: int = 12) -> DataFrame:
    """Additive decomposition of a monthly series (centred 2×12 moving average).

    The monthly series is tiny (one row per month), so its windows run over a
    single ordered partition.
    """
    stats = monthly.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("mean_sales").isNull()).alias("gaps")).first()
    if stats["n"] < 2 * period or stats["gaps"] > 0:
        raise ValueError("seasonal decomposition needs at least 24 consecutive months without gaps")
    half = period // 2
    w = Window.orderBy("month_start")
    x = F.col("observed")
    df = monthly.select("month_start", F.col("mean_sales").alias("observed")) \
        .withColumn("t", F.row_number().over(w) - 1)
    ma = (0.5 * F.lag(x, half).over(w) + sum(F.lag(x, k).over(w) for k in range(1, half))
          + x + sum(F.lead(x, k).over(w) for k in range(1, half)) + 0.5 * F.lead(x, half).over(w)) / period
    df = df.withColumn("trend", ma).withColumn("p", F.col("t") % period)
    phase = df.groupBy("p").agg(F.avg(F.col("observed") - F.col("trend")).alias("s"))
    centre = phase.agg(F.avg("s")).first()[0]
    out = df.join(F.broadcast(phase), "p").withColumn("seasonal", F.col("s") - F.lit(centre))
    return out.select("month_start", "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"))


def seasonal_profiles(panel: DataFrame) -> DataFrame:
    """Mean, sample deviation and count of sales by date, year-month, ISO week,
    weekday and day of month."""
    d = F.col("date")
    arr = F.array(
        F.struct(F.lit("date").alias("grouping"), F.date_format(d, "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("year_month").alias("grouping"), F.date_format(d, "yyyy-MM").alias("period")),
        F.struct(F.lit("week").alias("grouping"), iso_week(d).cast("string").alias("period")),
        F.struct(F.lit("weekday").alias("grouping"), weekday_mon0(d).cast("string").alias("period")),
        F.struct(F.lit("day_of_month").alias("grouping"), F.dayofmonth(d).cast("string").alias("period")))
    long = panel.where(F.col("sales").isNotNull()).select(F.inline(arr), "sales")
    return long.groupBy("grouping", "period").agg(F.avg("sales").alias("mean_sales"),
                                                  F.stddev_samp("sales").alias("std_sales"),
                                                  F.count(F.lit(1)).alias("n"))
