"""Language identification: held-out accuracy and the weight of each evidence."""

import os
import random

from pyspark.sql import functions as F

from demandspark.llm.language import fit, identify

WORDS = {"en": "the and of that with house river stone light under water", "de": "der und das nicht haus fluss stein licht unter wasser ist",
         "fr": "le et de que avec maison fleuve pierre lumière sous eau"}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = fit(docs.where("doc_id % 2 = 0"), per_language=100)
    held = docs.where("doc_id % 2 = 1").select("doc_id", "text", F.col("lang").alias("truth"),
                                               F.lit(None).cast("string").alias("declared"), F.lit("h").alias("host"))
    right = identify(held, model).agg(F.avg((F.col("lang") == F.col("truth")).cast("double")), F.avg(F.isnull("lang").cast("double"))).first()
    assert right[0] > 0.97 and right[1] < 0.02


def test_evidence_and_odd_rows(spark):
    rng = random.Random(1)
    model = fit(spark.createDataFrame([(prose(rng, l, 40), l) for l in WORDS for _ in range(30)] + [(None, "en"), ("x", None)],
                                      "text string, lang string"))
    assert model.languages == ["de", "en", "fr", "und"]
    rows = [(i, prose(rng, l, 60), l, f"www.site{i % 4}.{l}", 0) for i, l in enumerate([*WORDS] * 30)]
    rows += [
        (1000, "unter", None, "www.site1.de", 0),             # the host decides on a word of two languages
        (1001, prose(rng, "en", 80), "fr", "www.site1.fr", 0),  # a clear text beats a wrong declaration
        (1002, "", "en", "www.site1.en", 0), (1003, None, None, None, 0), (1004, "12 !?", "en", None, 0),
        (1005, "жщ ъэ юя " * 40, "en", None, 0),              # fits no language
        (None, prose(rng, "de", 30), None, None, 0), (5, rows[5][1], rows[5][2], rows[5][3], 0)]
    records = spark.createDataFrame(rows, "id long, text string, declared string, host string, prior int")
    out = identify(records, model)
    assert out.columns == ["id", "prior", "lang", "confidence"]
    got = [(r.id, r.lang) for r in out.collect()]
    assert len(got) == len(rows)
    want = {i: l for i, l in enumerate([*WORDS] * 30)} | {1000: "de", 1001: "en", 1002: None, 1003: None, 1004: None, 1005: None, None: "de"}
    assert dict(got) == want
    assert identify(records.limit(0), model).count() == 0
    clashing = records.select("text", "declared", "host", F.col("id").alias("d"), *(F.lit(7).alias(c) for c in ("likely", "lang", "s", "_0")))
    named = identify(clashing, model)
    assert named.columns == ["d", "likely", "lang", "s", "_0", "lang_", "confidence"]
    assert {r.d: r.lang_ for r in named.collect()} == want and {r.lang for r in named.collect()} == {7}
