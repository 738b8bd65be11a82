"""Jobs that apply the text operators to whole tables of a folder.

Each takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm import (decontaminate, language, language_model, licenses, line_dedup, packing, personal_data,
                             resampling, simhash, token_alignment, vector_search)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page: (doc_id, page_id, lang, confidence).

    A page's host and the language its markup declares are its own; a
    document's are its source and its label.
    """
    docs, pages = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "pages")
    none = F.lit(None).cast("long")
    visible = F.regexp_replace("html", r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    records = docs.select("doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")).unionByName(
        pages.select(none.alias("doc_id"), "page_id", visible.alias("text"),
                     F.regexp_extract("html", r"<html[^>]*\slang=[\"']?([A-Za-z]+)", 1).alias("declared"),
                     F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1).alias("host")))
    return language.identify(records, language.fit(docs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, to find related texts."""
    return vector_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequence and place of every piece of every document; no two
    near-duplicates share a sequence."""
    docs = _table(spark, tables_dir, "documents")
    groups = (simhash.near_duplicates(docs).where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("__doc"))
              .agg(F.min("component_id").alias("__group")))
    grouped = docs.join(groups, F.col("doc_id").cast("long") == F.col("__doc"), "left")
    return packing.pack(grouped, cluster=F.coalesce(F.col("__group"), packing.text_cluster(F.col("text"))))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents, how much of each is there and where."""
    return licenses.scan(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and the similarity."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, by SimHash fingerprint."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.fingerprint_text("fp").alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have, and how many went."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind is in standard
    form, the SHA-256 of those spans, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find(docs, personal_data.fit(docs))
    count = lambda kind: F.size(F.filter("patterned", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(personal_data.span_text(F.col("patterned")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document by how much its words are like the benchmark's,
    and the tenth of them drawn by it."""
    found = resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match up in every document; ``tokenizers``
    is the folder of their files, TOKENIZER_DIR unless given."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(
        _table(spark, tables_dir, "documents"),
        lambda: token_alignment.byte_level(os.path.join(folder, "byte_bpe_50k.json")),
        lambda: token_alignment.sentence_piece(os.path.join(folder, "piece_bpe_32k.model")),
        keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model that learns from six of
    seven documents, to find texts unlike the rest of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = language_model.score(_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
