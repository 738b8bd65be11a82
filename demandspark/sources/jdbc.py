"""JDBC sources of the hourly workload.

Reads go through Spark's JDBC data source: the selected columns and the
filters become the SELECT list and WHERE clause sent to the database, and a
numeric or date column with bounds splits the read into parallel range
queries.  No SQL text is assembled here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              properties: dict | None = None, partition_column: str | None = None, lower_bound=None,
              upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """A table over JDBC, optionally read in ``num_partitions`` parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    return df.select(*columns) if columns else df


def read_hourly_sources(spark: SparkSession, url: str, properties: dict | None = None,
                        tables: tuple[str, str, str] = ("inventory_snapshots", "zone_sales", "warehouse_zones")
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Inventory snapshots, zone order rows and warehouse zones with the columns the hourly jobs use."""
    inv, sales, zones = tables
    return (read_jdbc(spark, url, inv, ["platform", "wh_id", "product_id", "available_qty"], properties),
            read_jdbc(spark, url, sales, ["platform", "wh_id", "geo_id", "order_created_ts", "order_id"], properties),
            read_jdbc(spark, url, zones, ["wh_id", "geo_id", "geo_type"], properties))


def read_orders_in_range(spark: SparkSession, url: str, start: dt.datetime, end: dt.datetime,
                         table: str = "zone_sales", properties: dict | None = None,
                         num_partitions: int | None = None) -> DataFrame:
    """Zone order rows with ``start <= order_created_ts < end``; the range is sent to the
    database as a WHERE clause and, with ``num_partitions``, split into parallel reads."""
    df = read_jdbc(spark, url, table, None, properties,
                   "order_created_ts" if num_partitions else None, start, end, num_partitions)
    ts = F.col("order_created_ts")
    return df.where((ts >= F.lit(start)) & (ts < F.lit(end))) \
        .select(ts.alias("order_ts"), "wh_id", F.col("geo_id").alias("polygon_id"))
