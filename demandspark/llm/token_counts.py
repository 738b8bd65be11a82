"""Documents and their token counts in flat token files that have no index.

A file is a plain run of fixed-width token ids in which an end-of-document id
closes each document.  Blocks of the files are scanned side by side; a prefix
scan over a few numbers for each block then tells where the document that a
block begins in started, and how many documents came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandspark.llm.components import durable

#: Tokens that a task reads at a time.
BLOCK = 1 << 21


def _scan(blocks: Iterator[pd.DataFrame], separator: int, width: int, size: int) -> Iterator[pd.DataFrame]:
    """For each block the documents that begin and end in it, and one row (doc
    null) with its first and last separator and how many it has."""
    for batch in blocks:
        for row in batch.itertuples(index=False):
            store, path = fs.FileSystem.from_uri(row.file)
            with store.open_input_file(path) as f:
                f.seek(row.block * size * width)
                tokens = np.frombuffer(f.read(int(row.tokens) * width), f"<u{width}")
            at = np.flatnonzero(tokens == separator) + row.block * size
            yield pd.DataFrame({
                "file": row.file, "block": row.block, "doc": pd.array([pd.NA, *range(1, len(at))], "Int64"),
                "start": pd.array([at[0] if len(at) else pd.NA, *(at[:-1] + 1)], "Int64"),
                "end": pd.array([at[-1] if len(at) else pd.NA, *at[1:]], "Int64"), "separators": len(at)})


def count_tokens(spark: SparkSession, files: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Every document of the token files at ``files`` (a folder or pattern).

    Ids have ``width`` bytes, low byte first.  Returns (file, doc, start,
    tokens, closed): number of the document in its file from 0, its first
    token's place, its tokens without the separator, and whether a separator
    closes it.  Two separators in a row hold an empty document.  What follows
    the last separator is a document that isn't closed; nothing there is none.
    Bytes at the end that make no whole id don't count.  A task reads
    ``block`` tokens at a time.
    """
    # Only names and sizes are read here; the contents of the files are not.
    sizes = (spark.read.format("binaryFile").load(files)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size")).where("size > 0"))
    blocks = (sizes.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block))))
              .select("file", "block", F.least(F.lit(block), F.col("size") - F.col("block") * block).alias("tokens"))
              .repartition("file", "block"))
    found = blocks.mapInPandas(
        lambda b: _scan(b, separator, width, block), "file string, block long, doc long, start long, end long, separators long")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block is kept; the documents inside come from a second, cheap scan.
    ends = durable(found.where("doc is null").select(
        "file", "block", F.col("start").alias("first"), F.col("end").alias("last"), "separators",
        F.coalesce(F.sum("separators").over(before), F.lit(0)).alias("earlier"),
        (F.coalesce(F.last("end", ignorenulls=True).over(before), F.lit(-1)) + 1).alias("open")))
    inside = (found.where("doc is not null").join(ends.select("file", "block", "earlier"), ["file", "block"])
              .select("file", (F.col("earlier") + F.col("doc")).alias("doc"), "start", (F.col("end") - F.col("start")).alias("tokens"),
                      F.lit(True).alias("closed")))
    across = (ends.where("first is not null")
              .select("file", F.col("earlier").alias("doc"), F.col("open").alias("start"), (F.col("first") - F.col("open")).alias("tokens"),
                      F.lit(True).alias("closed")))
    rest = (ends.groupBy("file").agg(F.sum("separators").alias("doc"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"))
            .join(sizes, "file").where("size > start")
            .select("file", "doc", "start", (F.col("size") - F.col("start")).alias("tokens"), F.lit(False).alias("closed")))
    return inside.unionByName(across).unionByName(rest)
