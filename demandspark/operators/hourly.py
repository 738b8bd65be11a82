"""Hourly zone features: order counts per warehouse zone and hour, hour-of-day
weights, and the availability matrix used as model input.

All operators take and return DataFrames.  Wherever a later window or pivot
groups by the series key (warehouse, zone), the data is clustered on that key
once so the following aggregate and window reuse the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import ntz, safe_div

SERIES_KEYS = ["wh_id", "polygon_id"]


def orders_in_range(zone_sales: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Zone order rows with ``start <= order_created_ts < end`` (local, as stored).

    The range predicate sits directly on the scan so Parquet row groups
    outside it are skipped.  Repeats and NULLs are kept.
    """
    ts = F.col("order_created_ts")
    return (zone_sales
            .where((ts >= ntz(start)) & (ts < ntz(end)))
            .select(ts.alias("order_ts"), "wh_id", F.col("geo_id").alias("polygon_id")))


def hourly_orders(orders: DataFrame, ts_col: str = "order_ts") -> DataFrame:
    """Sparse count of order rows per (wh_id, polygon_id, local_date, local_hour).

    Rows with a NULL warehouse or zone take no part; repeated rows and NULL
    order ids are counted.  The aggregate combines map-side before it
    shuffles, so a hot warehouse only ships its partial counts.
    """
    ts = F.col(ts_col)
    return (orders
            .where(F.col("wh_id").isNotNull() & F.col("polygon_id").isNotNull())
            .groupBy("wh_id", "polygon_id", F.to_date(ts).alias("local_date"),
                     F.hour(ts).cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def date_hour_slots(start: dt.date, end: dt.date, inclusive_end: bool = True) -> Column:
    """Array of every hour from ``start`` 00:00 through ``end`` 00:00 (inclusive),
    or up to the hour before ``end`` 00:00 with ``inclusive_end=False``."""
    last = dt.datetime.combine(end, dt.time())
    if not inclusive_end:
        last -= dt.timedelta(hours=1)
    return F.sequence(ntz(start), ntz(last), F.expr("INTERVAL 1 HOUR"))


def dense_time_grid(counts: DataFrame, start: dt.date, end: dt.date, inclusive_end: bool = True) -> DataFrame:
    """Zero-filled hourly counts for every observed (wh_id, polygon_id).

    Each observed series is expanded into all hour slots of the range with a
    generator (``explode(sequence)``), so the grid is built per series and
    never through a Cartesian product.  The sparse counts and the zero rows
    are unioned, clustered once on the series key and summed; the result
    stays clustered for a following per-series window.
    """
    series = counts.select(*SERIES_KEYS).distinct()
    zeros = (series
             .select(*SERIES_KEYS, F.explode(date_hour_slots(start, end, inclusive_end)).alias("slot"))
             .select(*SERIES_KEYS, F.to_date("slot").alias("local_date"),
                     F.hour("slot").cast("int").alias("local_hour"), F.lit(0).cast("long").alias("order_count")))
    return (counts.select(*SERIES_KEYS, "local_date", "local_hour", "order_count")
            .unionByName(zeros)
            .repartition(*SERIES_KEYS)
            .groupBy(*SERIES_KEYS, "local_date", "local_hour")
            .agg(F.sum("order_count").alias("order_count")))


def hour_features(df: DataFrame, date_col: str = "local_date", hour_col: str = "local_hour",
                  weekend_days: tuple[int, ...] = (5, 6)) -> DataFrame:
    """Weekend flag (``weekend_days``, Monday 0; Saturday and Sunday by default)
    and the hour on the unit circle."""
    angle = F.lit(2.0 * 3.141592653589793) * F.col(hour_col) / F.lit(24.0)
    return (df.withColumn("is_weekend", F.weekday(date_col).isin(*weekend_days))
              .withColumn("hour_sin", F.sin(angle))
              .withColumn("hour_cos", F.cos(angle)))


def lag_columns(df: DataFrame, target: str, lags: list[int], keys: list[str], order: list[str],
                fill: object | None = None) -> DataFrame:
    """Row-offset lags ``{target}_lag_{n}`` per series.

    All lags share one window, so Spark sorts each series once.  ``fill``
    replaces missing lags (only the ``_lag_<n>`` columns it creates).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    cols = []
    for n in lags:
        c = F.lag(target, n).over(w)
        cols.append((F.coalesce(c, F.lit(fill)) if fill is not None else c).alias(f"{target}_lag_{n}"))
    return df.select("*", *cols)


def hourly_features(zone_sales: DataFrame, start_date: dt.date, end_date: dt.date,
                    lags: tuple[int, ...] = (1, 2, 3), inclusive_end: bool = True) -> DataFrame:
    """Dense hourly order counts with calendar and lag features.

    Orders are the rows with ``start_date 00:00 <= ts < end_date 00:00``; the
    grid runs through ``end_date 00:00`` inclusive, so its last slot is
    always 0.  Lags are taken over grid slots and missing lags are 0.
    """
    start = dt.datetime.combine(start_date, dt.time())
    end = dt.datetime.combine(end_date, dt.time())
    counts = hourly_orders(orders_in_range(zone_sales, start, end))
    dense = dense_time_grid(counts, start_date, end_date, inclusive_end)
    featured = hour_features(dense)
    out = lag_columns(featured, "order_count", list(lags), SERIES_KEYS, ["local_date", "local_hour"], fill=0)
    return out.select("wh_id", "polygon_id", "local_date", "local_hour", "order_count", "is_weekend",
                      "hour_sin", "hour_cos", *[f"order_count_lag_{n}" for n in lags])


def avg_availability(inventory: DataFrame) -> DataFrame:
    """Mean available quantity per (platform, wh_id, product_id).

    NULL and NaN quantities count as 0; negative values are kept.  Keys with
    a NULL part take no part.
    """
    qty = F.col("available_qty")
    clean = F.when(qty.isNull() | F.isnan(qty), F.lit(0.0)).otherwise(qty)
    return (inventory
            .where(F.col("platform").isNotNull() & F.col("wh_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("platform", "wh_id", "product_id")
            .agg(F.avg(clean).alias("avg_availability")))


def zone_hour_weights(zone_sales: DataFrame) -> DataFrame:
    """Each hour's share of a zone's order rows, per (platform, wh_id, geo_id).

    hourly_orders counts rows with a non-NULL order_id (not distinct).  The
    zone total comes from a window over the already aggregated hours, which
    are at most 24 rows per zone.
    """
    keys = ["platform", "wh_id", "geo_id"]
    hourly = (zone_sales
              .where(F.col("platform").isNotNull() & F.col("wh_id").isNotNull() & F.col("geo_id").isNotNull())
              .groupBy(*keys, F.hour("order_created_ts").cast("int").alias("order_hour"))
              .agg(F.count("order_id").alias("hourly_orders")))
    total = F.sum("hourly_orders").over(Window.partitionBy(*keys))
    return hourly.withColumn("hour_weight", safe_div(F.col("hourly_orders").cast("double"), total))


def pincode_zones(warehouse_zones: DataFrame, geo_type: str = "Pincode") -> DataFrame:
    """Distinct (wh_id, geo_id) whose geo_type equals ``geo_type`` exactly."""
    return (warehouse_zones.where(F.col("geo_type") == geo_type)
            .where(F.col("wh_id").isNotNull() & F.col("geo_id").isNotNull())
            .select("wh_id", "geo_id").distinct())


def hour_weight_matrix(weights: DataFrame) -> DataFrame:
    """One row per zone with hw_00 … hw_23; hours without orders are 0.

    The pivot values are fixed to the 24 hours, so Spark does not scan for
    them and the output always has 24 columns.  Zones whose weights are all
    undefined (no counted order) drop out.
    """
    hours = list(range(24))
    pivoted = (weights.where(F.col("hour_weight").isNotNull())
               .groupBy("platform", "wh_id", "geo_id")
               .pivot("order_hour", hours)
               .agg(F.first("hour_weight")))
    return pivoted.select("platform", "wh_id", "geo_id",
                          *[F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"hw_{h:02d}") for h in hours])


def availability_matrix(inventory: DataFrame, zone_sales: DataFrame, warehouse_zones: DataFrame) -> DataFrame:
    """Per (platform, wh_id, geo_id, product_id): the zone's 24 hour weights
    beside the product's mean availability.

    Products fan out to the pincode zones of their warehouse; zones without
    counted orders drop.  The zone table and the weight matrix are small
    (zones × 24), the product side is the large one.
    """
    avail = avg_availability(inventory)
    zones = pincode_zones(warehouse_zones)
    matrix = hour_weight_matrix(zone_hour_weights(zone_sales))
    zone_weights = matrix.join(zones, ["wh_id", "geo_id"], "inner")
    out = avail.join(zone_weights, ["platform", "wh_id"], "inner")
    return out.select("platform", "wh_id", "geo_id", "product_id",
                      *[f"hw_{h:02d}" for h in range(24)], "avg_availability")
