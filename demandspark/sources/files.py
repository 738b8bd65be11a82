"""File sources: the daily sales export as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandspark import schemas
from demandspark.operators.features import require_columns


def read_daily_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the daily store-item sales export with its declared schema.

    The stored column names are checked first (Parquet footer or CSV header
    only), so a missing column fails with an error naming it instead of
    reading as NULL.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        require_columns(header)
        return spark.read.option("header", True).schema(schemas.DAILY_SALES_TEXT).csv(path)
    require_columns(spark.read.parquet(path).columns)
    return spark.read.schema(schemas.DAILY_SALES_TEXT).parquet(path)
