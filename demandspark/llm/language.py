"""Language of texts: several kinds of evidence joined by Bayes' rule.

The text speaks through a model of byte trigrams.  What its markup declares
counts as much as such declarations have proved right over the whole corpus.
The prior is what else comes from the same host; hosts with few texts lean on
their domain, domains on their address suffix and suffixes on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import durable
from demandspark.llm.word_bytes import LETTERS, blobs

#: Hashed trigrams; a text counts as this many independent ones at most.
BUCKETS, INDEPENDENT = 1 << 15, 40
#: Texts that a group's prior borrows from the group above it.
BORROWED = 5.0
UNKNOWN = "und"


@dataclass
class TextModel:
    """Log-likelihood of each hashed trigram in each language; the last,
    UNKNOWN, finds all of them equally likely."""

    languages: list[str]
    table: np.ndarray


def _trigrams(blob: bytes) -> np.ndarray:
    """Bucket of the trigram at each letter, -1 at other bytes; all that is no
    letter is one character."""
    x = LETTERS[np.frombuffer(blob + b"  ", np.uint8)].astype(np.uint32)
    x[(x >= ord("0")) & (x <= ord("9"))] = 0
    first, second = x[:-2], x[1:-1]
    third = x[2:] * (second > 0)  # never on to the next word, which may be another text's
    mixed = first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B) + third * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    bucket = (mixed * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int32)
    bucket[first == 0] = -1
    return bucket


def fit(labelled: DataFrame, per_language: int = 2000, text_col: str = "text", lang_col: str = "lang") -> TextModel:
    """Trigram model of about ``per_language`` labelled texts for each language,
    chosen by a hash.  Null texts and labels take no part."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.lower(F.col(lang_col).cast("string")).alias("lang"), F.col(text_col).alias("text"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.coalesce(*(F.when(F.col("lang") == l, min(1.0, per_language / counts[l])) for l in languages), F.lit(0.0))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = _trigrams(text)
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(found[found >= 0], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": total[seen]})

    sums = (chosen.select("lang", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages) + 1, BUCKETS), 0.1)
    table[[languages.index(l) for l in sums["lang"]], sums["bucket"].to_numpy(int)] += sums["n"].to_numpy(float)
    table = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    return TextModel([*languages, UNKNOWN], table)


def text_evidence(records: DataFrame, model: TextModel) -> DataFrame:
    """``records`` with column text replaced by ``likely``, its log-likelihood in
    each of the model's languages (all 0 without letters)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, blob, bounds in blobs(batch.column("text").to_pylist()):
                bucket = _trigrams(blob)
                real = np.concatenate([[0], np.cumsum(bucket >= 0)])[bounds]
                bucket = bucket[bucket >= 0]
                n = np.diff(real)
                sums = np.zeros((len(n), len(model.languages)))
                for i, row in enumerate(model.table):
                    sums[n > 0, i] = np.add.reduceat(row[bucket], real[:-1][n > 0], dtype=np.float64) if len(bucket) else 0
                out.append(sums * (np.minimum(n, INDEPENDENT) / np.maximum(n, 1))[:, None])
            likely = pa.array(list(np.concatenate(out)) if out else [], pa.list_(pa.float64()))
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, pa.field("likely", likely.type), likely)

    schema = ", ".join("likely array<double>" if c == "text" else f"`{c}` {t}" for c, t in records.dtypes)
    return records.withColumn("text", F.col("text").cast("binary")).mapInArrow(score, schema)


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often it comes up."""
    return F.transform(F.array(value), use)[0]


def _shares(logs: Column) -> Column:
    """Probabilities from logarithms, the largest first taken off."""
    odds = lambda l: F.transform(l, lambda x: F.exp(x - F.array_max(l)))
    part = lambda o: F.transform(o, lambda x: x / F.aggregate(o, F.lit(0.0), lambda a, y: a + y))
    return _bound(logs, lambda l: _bound(odds(l), part))


def identify(records: DataFrame, model: TextModel, least: float = 0.5) -> DataFrame:
    """Language of each record and how sure it is.

    ``records`` has the columns text, declared (language its markup names, if
    any) and host (null counts as one host), besides any others.  Returns the
    others with lang and confidence, which end in an underscore where a column
    of that name is there already.  lang is null for a text without letters, for
    one that fits no language and for one whose language is less likely than
    ``least``.
    """
    n = len(model.languages)
    others = [c for c in records.columns if c not in ("text", "declared", "host")]
    # Under names that no step below uses, the other columns can be called anything.
    records = records.toDF(*(f"_{others.index(c)}" if c in others else c for c in records.columns))
    host = F.lower(F.coalesce("host", F.lit("")))
    scored = durable(text_evidence(records, model)
                     .withColumn("host", host)
                     .withColumn("declared", F.coalesce(F.lower(F.regexp_extract("declared", "^\\s*([A-Za-z]{2,3})", 1)), F.lit("")))
                     .withColumn("alone", _shares(F.col("likely"))))
    sums = lambda c: F.array(*(F.sum(F.get(c, F.lit(i))) for i in range(n)))
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)

    def prior(own: Column, above: Column) -> Column:
        return _bound(F.struct(own.alias("own"), above.alias("above")), lambda p: F.transform(
            p["own"], lambda x, i: (x + BORROWED * F.get(p["above"], i)) / (total(p["own"]) + BORROWED)))

    # Each level sums the one below, so only the hosts are counted over all rows.
    hosts = (scored.groupBy("host").agg(sums("alone").alias("h"))
             .withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)))
    hosts = durable(hosts)
    domains = hosts.groupBy("domain", "suffix").agg(sums("h").alias("d"))
    suffixes = hosts.groupBy("suffix").agg(sums("h").alias("s"))
    everything = [x or 0.0 for x in hosts.agg(sums("h").alias("all")).first()["all"]]
    overall = F.array(*(F.lit((x + 1) / (sum(everything) + n)) for x in everything))
    priors = (hosts.join(domains, ["domain", "suffix"]).join(suffixes, "suffix")
              .withColumn("s", prior(F.col("s"), overall)).withColumn("d", prior(F.col("d"), F.col("s")))
              .select("host", "h", "d"))
    # How often each language's texts come with each declaration.
    said = scored.groupBy("declared").agg(sums("alone").alias("c"))
    trust = said.select("declared", F.array(*(
        (F.get("c", F.lit(i)) + 0.5) / F.lit(of + 50) for i, of in enumerate(everything))).alias("trust"))
    # A record's own text is taken off its host's sums: it already speaks for itself.
    neighbours = F.transform("h", lambda x, i: F.greatest(x - F.get("alone", i), F.lit(0.0)))
    fused = (scored.join(priors, "host").join(trust, "declared")
             .withColumn("prior", prior(neighbours, F.col("d")))
             .withColumn("sure", _shares(F.transform("likely", lambda x, i: x + F.log(F.get("prior", i)) + F.log(F.get("trust", i)))))
             .withColumn("confidence", F.array_max("sure"))
             .withColumn("lang", F.get(F.array(*map(F.lit, model.languages)), F.array_position("sure", F.col("confidence")).cast("int") - 1)))
    known = (F.col("lang") != UNKNOWN) & (F.col("confidence") >= least) & F.exists("likely", lambda x: x != 0)
    taken = {c.lower() for c in others}
    free = lambda name: f"{name}_" if name in taken else name
    return fused.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(others)),
                        F.when(known, F.col("lang")).alias(free("lang")), F.col("confidence").alias(free("confidence")))
