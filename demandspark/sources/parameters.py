"""Planners' parameter sheets: read as text, cast column by column.

Sheets arrive as text exports.  Numbers accept a plain decimal after trimming,
dates exactly YYYY-MM-DD naming a real day, priorities a whole number;
anything else becomes NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark import schemas
from demandspark.functions import parse_date_text, parse_decimal_text, parse_int_text

# Typed form of each sheet: column -> kind ('text', 'number', 'date', 'int').
SHEETS = {
    "sku_growth": {"wh_code": "text", "sku": "text", "start_date": "date", "end_date": "date",
                   "growth_factor": "number", "rule_seq": "int"},
    "category_growth": {"wh_code": "text", "category": "text", "start_date": "date", "end_date": "date",
                        "growth_factor": "number", "rule_seq": "int"},
    "demand_mapping": {"wh_code": "text", "parent_sku": "text", "child_sku": "text", "demand_shift_perc": "number",
                       "start_date": "date", "end_date": "date", "rule_seq": "int"},
    "equations": {"country_code": "text", "sku_tier": "text", "x6": "number", "x5": "number", "x4": "number",
                  "x3": "number", "x2": "number", "x": "number", "a": "number"},
    "cappings": {"country_code": "text", "sku_tier": "text", "ub": "number", "lb": "number"},
}

TEXT_SCHEMAS = {"sku_growth": schemas.SKU_GROWTH, "category_growth": schemas.CATEGORY_GROWTH,
                "demand_mapping": schemas.DEMAND_MAPPING, "equations": schemas.EQUATIONS,
                "cappings": schemas.CAPPINGS}

_CASTS = {"text": lambda c: c, "number": parse_decimal_text, "date": parse_date_text, "int": parse_int_text}


def cast_sheet(text: DataFrame, sheet: str) -> DataFrame:
    """Typed columns of a text sheet; unparseable values are NULL; one row per input row."""
    kinds = SHEETS[sheet]
    return text.select(*[_CASTS[kind](F.col(name).cast("string")).alias(name) for name, kind in kinds.items()])


def planner_sheet(lines: DataFrame, sheet: str, one_per: tuple[str, ...] = ()) -> DataFrame:
    """Typed lines of one sheet from the table of all sheets; a repeated line counts once.

    With ``one_per``, only the first line for each value of these columns counts.
    """
    own = lines.where(F.col("sheet") == sheet).dropDuplicates(["line"])
    if one_per:
        own = own.groupBy(*one_per).agg(F.min_by(F.struct(*SHEETS[sheet]), "line").alias("first")).select("first.*")
    return cast_sheet(own, sheet)


def read_sheet(spark: SparkSession, path: str, sheet: str, fmt: str = "csv") -> DataFrame:
    """Read a sheet export as text with its declared schema and cast it."""
    reader = spark.read.schema(TEXT_SCHEMAS[sheet])
    raw = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    return cast_sheet(raw, sheet)
