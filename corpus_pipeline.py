"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir), where docs has the columns of the
documents table, and returns a DataFrame.  All but the last return those
columns again.  ``run`` writes each stage's result to the shared work folder
and starts the next from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm import decontaminate, language, line_dedup, packing, simhash
from demandspark.session import stage_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told.  Texts without letters and texts
    that fit no language go; each row is judged by itself, whatever its id."""
    # All that the decision rests on tells a row from others of the same id.
    row = F.struct("doc_id", F.xxhash64("text").alias("body"), "lang", "source")
    records = docs.select(row.alias("row"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    rejected = (language.identify(records, language.fit(docs)).where(F.col("lang").isNull())
                .select(F.sha2(F.to_json("row"), 256).alias("__row")).distinct())
    return docs.join(rejected, F.sha2(F.to_json(row), 256) == F.col("__row"), "left_anti")


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the lines that earlier ones have; n_chars follows
    the text."""
    out = line_dedup.dedup_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id; a
    null id comes last.  Different texts of one id are different documents."""
    keyed = docs.withColumn("__row", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text"))
    groups = (simhash.near_duplicates(keyed, id_col="__row")
              .select(F.col("doc_id").alias("__row"), "component_id").distinct())
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = (keyed.select("__row", "doc_id").distinct().join(groups, "__row")
             .groupBy("component_id").agg(F.min(place)["__row"].alias("__row")))
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontaminate.without_benchmark(docs, benchmark).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: (bin_id, doc_ids, n_chars, text)."""
    return packing.sequences(packing.pack(docs, with_text=True))


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = stage_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
