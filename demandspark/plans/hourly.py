"""Hourly workload jobs over the zone order and inventory tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandspark.operators import hourly, hourly_model
from demandspark.session import input_key, stage_path
from demandspark.sources import sinks
from demandspark.sources.tables import read_table, table_path

START_DATE = dt.date(2024, 12, 1)
END_DATE = dt.date(2024, 12, 31)
FORECAST_FROM = dt.date(2024, 12, 24)

ZONE_SALES_COLUMNS = ["platform", "wh_id", "geo_id", "order_created_ts", "order_id"]


def orders_in_range(spark: SparkSession, tables_dir: str, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    """Zone order rows of a half-open local time range, columns the hourly jobs use."""
    start = start or dt.datetime.combine(START_DATE, dt.time())
    end = end or dt.datetime.combine(END_DATE, dt.time())
    zs = read_table(spark, tables_dir, "zone_sales", ["order_created_ts", "wh_id", "geo_id"])
    return hourly.orders_in_range(zs, start, end)


def hourly_features(spark: SparkSession, tables_dir: str, start_date: dt.date = START_DATE,
                    end_date: dt.date = END_DATE) -> DataFrame:
    """Dense hourly order counts per zone with weekend flag, cyclic hour and three lags."""
    zs = read_table(spark, tables_dir, "zone_sales", ["order_created_ts", "wh_id", "geo_id"])
    return hourly.hourly_features(zs, start_date, end_date)


def hourly_order_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders expected per zone and hour of the last week, one hour ahead, beside the real ones."""
    zs = read_table(spark, tables_dir, "zone_sales", ["order_created_ts", "wh_id", "geo_id"])
    rows = hourly.hourly_features(zs, START_DATE, END_DATE, inclusive_end=False)
    path = stage_path(spark, "hourly_features", input_key(spark, table_path(tables_dir, "zone_sales")))
    return hourly_model.forecast_next_hour(sinks.replace_table(rows, path, None), FORECAST_FROM)


def hourly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse hourly order counts per zone over the whole table."""
    zs = read_table(spark, tables_dir, "zone_sales", ["order_created_ts", "wh_id", "geo_id"])
    return hourly.hourly_orders(zs.withColumnRenamed("geo_id", "polygon_id"), ts_col="order_created_ts")


def zone_hour_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day share of each zone's order rows."""
    zs = read_table(spark, tables_dir, "zone_sales", ["platform", "wh_id", "geo_id", "order_created_ts", "order_id"])
    return hourly.zone_hour_weights(zs)


def avg_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean available quantity per platform, warehouse and product."""
    inv = read_table(spark, tables_dir, "inventory_snapshots")
    return hourly.avg_availability(inv)


def availability_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone hour weights beside mean product availability, as model input."""
    inv = read_table(spark, tables_dir, "inventory_snapshots")
    zs = read_table(spark, tables_dir, "zone_sales", ["platform", "wh_id", "geo_id", "order_created_ts", "order_id"])
    wz = read_table(spark, tables_dir, "warehouse_zones")
    return hourly.availability_matrix(inv, zs, wz)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns, for the comparison tests.

ORDERS_IN_RANGE_SQL = """
SELECT order_created_ts AS order_ts, wh_id, geo_id AS polygon_id
FROM zone_sales
WHERE order_created_ts >= TIMESTAMP '2024-12-01 00:00:00' AND order_created_ts < TIMESTAMP '2024-12-31 00:00:00'
"""

HOURLY_ORDERS_SQL = """
SELECT wh_id, geo_id AS polygon_id, CAST(order_created_ts AS DATE) AS local_date,
       CAST(hour(order_created_ts) AS INTEGER) AS local_hour, count(*) AS order_count
FROM zone_sales WHERE wh_id IS NOT NULL AND geo_id IS NOT NULL
GROUP BY ALL
"""

HOURLY_FEATURES_SQL = """
WITH o AS (
  SELECT wh_id, geo_id AS polygon_id, order_created_ts AS ts FROM zone_sales
  WHERE order_created_ts >= TIMESTAMP '2024-12-01 00:00:00' AND order_created_ts < TIMESTAMP '2024-12-31 00:00:00'
    AND wh_id IS NOT NULL AND geo_id IS NOT NULL),
c AS (SELECT wh_id, polygon_id, date_trunc('hour', ts) AS slot, count(*) AS n FROM o GROUP BY ALL),
s AS (SELECT DISTINCT wh_id, polygon_id FROM o),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-12-01 00:00:00', TIMESTAMP '2024-12-31 00:00:00',
                                    INTERVAL 1 HOUR)) AS slot),
d AS (SELECT s.wh_id, s.polygon_id, g.slot, coalesce(c.n, 0) AS order_count
      FROM s CROSS JOIN g LEFT JOIN c ON c.wh_id = s.wh_id AND c.polygon_id = s.polygon_id AND c.slot = g.slot)
SELECT wh_id, polygon_id, CAST(slot AS DATE) AS local_date, CAST(hour(slot) AS INTEGER) AS local_hour,
       order_count,
       dayofweek(slot) IN (0, 6) AS is_weekend,
       sin(2 * pi() * hour(slot) / 24.0) AS hour_sin, cos(2 * pi() * hour(slot) / 24.0) AS hour_cos,
       coalesce(lag(order_count, 1) OVER w, 0) AS order_count_lag_1,
       coalesce(lag(order_count, 2) OVER w, 0) AS order_count_lag_2,
       coalesce(lag(order_count, 3) OVER w, 0) AS order_count_lag_3
FROM d WINDOW w AS (PARTITION BY wh_id, polygon_id ORDER BY slot)
"""

ZONE_HOUR_WEIGHTS_SQL = """
WITH h AS (
  SELECT platform, wh_id, geo_id, CAST(hour(order_created_ts) AS INTEGER) AS order_hour,
         count(order_id) AS hourly_orders
  FROM zone_sales WHERE platform IS NOT NULL AND wh_id IS NOT NULL AND geo_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(hourly_orders) OVER z <> 0
               THEN hourly_orders / sum(hourly_orders) OVER z END AS hour_weight
FROM h WINDOW z AS (PARTITION BY platform, wh_id, geo_id)
"""

AVG_AVAILABILITY_SQL = """
SELECT platform, wh_id, product_id,
       avg(CASE WHEN available_qty IS NULL OR isnan(available_qty) THEN 0 ELSE available_qty END) AS avg_availability
FROM inventory_snapshots
WHERE platform IS NOT NULL AND wh_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

AVAILABILITY_MATRIX_SQL = """
WITH z AS (SELECT DISTINCT wh_id, geo_id FROM warehouse_zones WHERE geo_type = 'Pincode'),
a AS (""" + AVG_AVAILABILITY_SQL + """),
h AS (SELECT platform, wh_id, geo_id, hour(order_created_ts) AS hr, count(order_id) AS n FROM zone_sales
      WHERE platform IS NOT NULL AND wh_id IS NOT NULL AND geo_id IS NOT NULL GROUP BY ALL),
w AS (SELECT platform, wh_id, geo_id, hr, n / sum(n) OVER (PARTITION BY platform, wh_id, geo_id) AS hw
      FROM h QUALIFY sum(n) OVER (PARTITION BY platform, wh_id, geo_id) > 0),
m AS (SELECT platform, wh_id, geo_id,
""" + ",\n".join(f"      coalesce(max(CASE WHEN hr = {h} THEN hw END), 0) AS hw_{h:02d}" for h in range(24)) + """
      FROM w GROUP BY ALL)
SELECT m.platform, m.wh_id, m.geo_id, a.product_id,
""" + ", ".join(f"hw_{h:02d}" for h in range(24)) + """, a.avg_availability
FROM m JOIN z ON m.wh_id = z.wh_id AND m.geo_id = z.geo_id
JOIN a ON a.platform = m.platform AND a.wh_id = m.wh_id
"""
