"""Sinks: full-refresh tables partitioned by date and append-only run logs.

A refresh replaces the whole table, so a rerun for the same day leaves
exactly one copy of every row.  Run logs are appended with one
``updated_at`` per run, each run in its own folder; readers take the newest
run per key.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.functions import ntz


def replace_table(df: DataFrame, path: str, partition_by: str | None = "date_",
                  cluster_by: list[str] | None = None) -> DataFrame:
    """Full refresh of the table at ``path``; returns the table read back.

    Each refresh is a folder of its own, named by its time, and the newest
    finished one is current.  Spark's empty success file, written last, makes
    it so in one step: a reader gets the earlier refresh or the new one whole,
    results that still read an earlier one stay valid, and a refresh that
    fails changes nothing.  Earlier refreshes are left for the cluster's
    retention rules to remove.

    Rows are clustered by the partition column and sorted by it and
    ``cluster_by`` within each file, so later filters on those keys skip data;
    adaptive execution deals a large day out to several tasks.
    """
    spark = df.sparkSession
    version = os.path.join(path, f"{time.time_ns():020}-{uuid.uuid4().hex}")
    writer = df.write
    if partition_by:
        out = df.hint("rebalance", F.col(partition_by)).sortWithinPartitions(partition_by, *(cluster_by or []))
        writer = out.write.partitionBy(partition_by)
    writer.parquet(version)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def _current(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished refresh."""
    folders = (os.path.join(path, name) for name in reversed(folder_names(spark, path)))
    return next((f for f in folders if is_finished(spark, f)), None)


def read_table_at(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current refresh of a table, columns in the order of ``schema`` when given."""
    version = _current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished refresh of a table at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(version)
    return df.select(*schema.fieldNames()) if schema is not None else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a refresh of the table at ``path`` has been finished."""
    return _current(spark, path) is not None


def mark_finished(spark: SparkSession, path: str) -> None:
    """Leave a mark at ``path`` that a stage of a run is finished."""
    spark.range(1).write.mode("overwrite").parquet(path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing to the folder ``path``, as ``mark_finished`` does."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in store.listStatus(p)) if store.exists(p) else []


def append_run(df: DataFrame, path: str, run_ts, partition_by: str | None = None) -> DataFrame:
    """Append one run to a log, stamped ``updated_at = run_ts``; returns the run read back.

    The run lands in its own folder named by the timestamp, so repeating a
    run after a failure rewrites that folder instead of duplicating rows.
    Readers that filter on ``partition_by`` open no other runs' files.
    """
    spark = df.sparkSession
    stamp = run_ts.strftime("%Y%m%dT%H%M%S%f")
    stamped = df.withColumn("updated_at", ntz(run_ts))
    run_path = os.path.join(path, f"run={stamp}")
    writer = stamped.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(run_path)
    return spark.read.schema(stamped.schema).parquet(run_path).select(stamped.columns)


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All runs of an append-only log."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.drop("run") if "run" in df.columns else df
