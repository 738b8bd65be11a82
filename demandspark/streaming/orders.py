"""Streaming hourly order counts and daily unit sales.

Both read their source folder as a file stream, aggregate with checkpointed
state, and upsert changed rows per micro-batch into a sink folder.  A stop
and restart resumes from the checkpoint: committed batches are not re-read
and a replayed batch overwrites its own output, so no row is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandspark import schemas
from demandspark.functions import ORDER_OFFSETS, local_time
from demandspark.streaming.sinks import batch_writer, read_current

HOURLY_KEYS = ["wh_id", "geo_id", "window_start"]
UNIT_KEYS = ["country_code", "date_", "sku"]


def hourly_order_counts(events: DataFrame, late_tolerance: str | None = None) -> DataFrame:
    """One-hour tumbling counts per (wh_id, geo_id) on order_created_ts.

    Without ``late_tolerance`` every late row is still counted in its own
    hour (state keeps all windows); with it, state older than the tolerance
    behind the newest event is dropped.
    """
    rows = events.where(F.col("wh_id").isNotNull() & F.col("geo_id").isNotNull())
    if late_tolerance:
        rows = rows.withWatermark("order_created_ts", late_tolerance)
    counts = rows.groupBy("wh_id", "geo_id", F.window("order_created_ts", "1 hour").alias("w")) \
        .agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select("wh_id", "geo_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"), "order_count")


def daily_unit_counts(items: DataFrame, headers: DataFrame, markets=("ae", "sa")) -> DataFrame:
    """Distinct valid units per (country_code, date_, sku) from a stream of order items.

    Order headers are a static table (one row per order id); items of
    orders missing from it are not counted.  Repeated item rows are dropped
    by item_nr with streaming state before counting.
    """
    orders = (headers.where((F.col("status") == "delivered") & F.col("country_code").isin(*markets))
              .select("order_id", "country_code",
                      F.to_date(local_time(F.col("created_at"), F.col("country_code"), ORDER_OFFSETS)).alias("date_"))
              .dropDuplicates(["order_id"]))
    units = items.where(F.col("cancel_reason_code").isNull()).select("order_id", "item_nr", "sku")
    joined = units.join(orders, "order_id", "inner").dropDuplicates(["item_nr"])
    return joined.groupBy("country_code", "date_", "sku").agg(F.count(F.lit(1)).alias("units_sold"))


def start_hourly_orders(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                        files_per_batch: int | None = None, late_tolerance: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.ZONE_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(source_dir)
    return (hourly_order_counts(events, late_tolerance).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path).foreachBatch(batch_writer(sink_path)).start())


def start_daily_units(spark: SparkSession, items_dir: str, headers: DataFrame, sink_path: str,
                      checkpoint_path: str, files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.ORDER_ITEMS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    items = reader.parquet(items_dir)
    return (daily_unit_counts(items, headers).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path).foreachBatch(batch_writer(sink_path)).start())


HOURLY_SCHEMA = T.StructType([T.StructField("wh_id", T.StringType()), T.StructField("geo_id", T.StringType()),
                              T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("window_end", T.TimestampNTZType()),
                              T.StructField("order_count", T.LongType())])
UNITS_SCHEMA = T.StructType([T.StructField("country_code", T.StringType()), T.StructField("date_", T.DateType()),
                             T.StructField("sku", T.StringType()), T.StructField("units_sold", T.LongType())])


def hourly_orders_result(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current hourly counts held by the sink."""
    return read_current(spark, sink_path, HOURLY_KEYS, HOURLY_SCHEMA)


def daily_units_result(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current daily unit counts held by the sink."""
    return read_current(spark, sink_path, UNIT_KEYS, UNITS_SCHEMA)
