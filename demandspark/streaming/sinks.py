"""Exactly-once upsert sink for streaming aggregates.

Each micro-batch's changed rows are written to ``<sink>/batch=<id>``,
overwriting that folder when a batch is replayed after a restart.  Readers
take, per key, the row of the highest batch: in update mode a batch carries
the full new value of every key it changed, so that row is current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(os.path.join(sink_path, f"batch={batch_id}"))
    return write


def read_current(spark: SparkSession, sink_path: str, keys: list[str], schema) -> DataFrame:
    """Latest value per key across all batches of the sink."""
    full = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    df = spark.read.schema(full).parquet(os.path.join(sink_path, "batch=*"))
    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max("_batch").over(w)).where(F.col("_batch") == F.col("_last")) \
        .drop("_batch", "_last")
