"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandspark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Selecting ``columns`` here keeps the scan's ReadSchema to what a job uses.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
