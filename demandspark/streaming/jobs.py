"""Streaming jobs over a table folder: start, drain what is available, stop,
and return the sink's current result.

Checkpoint and sink live under the shared work folder.  Calling a job again
goes on with the same stream, so only files that arrived since are read, and
every row counts exactly once.  A stream starts afresh when a file it has read
was changed or removed, when a table it joins has changed, or with new code.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame, SparkSession

from demandspark.session import input_key, listing, stage_path
from demandspark.sources.tables import read_table, table_path
from demandspark.streaming import orders


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source for ``path``: the folder itself, or a pattern
    matching just the file when the table is a single file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path + "*"


def stream_dir(spark: SparkSession, name: str, source: str, *joined: str) -> str:
    """Folder of the stream over ``source`` to go on with.

    Each folder lists the files its stream may have read.  The first one whose
    files are all there unchanged is taken, or else a new one; ``joined`` are the
    tables that must not have changed at all.
    """
    now = {f for f in listing(spark, source) if not f.rsplit("/", 1)[-1].startswith(("_", "."))}
    base = stage_path(spark, "streams", name, input_key(spark, *joined), hashlib.sha1(source.encode("utf-8")).hexdigest()[:20])
    jvm = spark.sparkContext._jvm
    for number in itertools.count():
        folder = f"{base}/{number}"
        done = jvm.org.apache.hadoop.fs.Path(f"{folder}/files")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        seen = {r.file for r in spark.read.schema("file string").parquet(f"{folder}/files").collect()} if fs.exists(done) else set()
        if seen <= now:
            if now - seen:
                # Written before the stream reads them: a stopped run may have read any of these.
                spark.createDataFrame([(f,) for f in sorted(now - seen)], "file string").write.mode("append").parquet(f"{folder}/files")
            return folder


def streaming_hourly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order counts per zone kept by a checkpointed stream over zone_sales."""
    base = stream_dir(spark, "hourly_orders", table_path(tables_dir, "zone_sales"))
    q = orders.start_hourly_orders(spark, stream_source(spark, table_path(tables_dir, "zone_sales")),
                                   f"{base}/sink", f"{base}/checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return orders.hourly_orders_result(spark, f"{base}/sink")


def streaming_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid units per market, local day and SKU from a stream of order items."""
    base = stream_dir(spark, "daily_units", table_path(tables_dir, "order_items"), table_path(tables_dir, "order_headers"))
    headers = read_table(spark, tables_dir, "order_headers")
    q = orders.start_daily_units(spark, stream_source(spark, table_path(tables_dir, "order_items")), headers,
                                 f"{base}/sink", f"{base}/checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return orders.daily_units_result(spark, f"{base}/sink")


# Reference SQL (DuckDB): the batch results the streams must end with.

STREAMING_HOURLY_ORDERS_SQL = """
SELECT wh_id, geo_id, date_trunc('hour', order_created_ts) AS window_start,
       date_trunc('hour', order_created_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS order_count
FROM zone_sales WHERE wh_id IS NOT NULL AND geo_id IS NOT NULL
GROUP BY ALL
"""

STREAMING_DAILY_UNITS_SQL = """
WITH h AS (SELECT DISTINCT order_id, country_code,
                  CAST(created_at + CASE country_code WHEN 'ae' THEN INTERVAL 4 HOUR ELSE INTERVAL 3 HOUR END AS DATE)
                    AS date_
           FROM order_headers WHERE status = 'delivered' AND country_code IN ('ae', 'sa'))
SELECT h.country_code, h.date_, i.sku, count(DISTINCT i.item_nr) AS units_sold
FROM order_items i JOIN h ON h.order_id = i.order_id
WHERE i.cancel_reason_code IS NULL
GROUP BY ALL
"""
