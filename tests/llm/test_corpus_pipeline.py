"""The corpus pipeline on small documents with odd rows."""

import random

import corpus_pipeline

WORDS = {"en": "the and of that with house river stone light under water", "de": "der und das nicht haus fluss stein licht unter wasser ist"}


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "s", "er"]) for _ in range(n))
    item = prose("en", 30)
    rows = [(i, "\n".join(prose(lang, 25) for _ in range(4)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 20)]
    rows += [
        (100, "12345 !!! ???", "en", "s1"),                     # no language
        (101, rows[0][1], "en", "s1"),                          # a copy
        (102, rows[1][1] + "\nkurz", "de", "s1"),
        (103, f"{prose('en', 40)} {item} {prose('en', 10)}", "en", "s2"),  # a benchmark item
        (104, None, None, None), (105, "", "en", None), (None, prose("en", 50), "en", "s0"), rows[3]]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    tables = str(tmp_path)
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    kept = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tables}/{k}")
        out = spark.read.parquet(f"{tables}/{k}")
        if k < 4:
            assert out.dtypes == docs.dtypes
            kept[name] = [r.doc_id for r in out.collect()]
        docs = out
    first = set(range(40))
    assert set(kept["language"]) == first | {101, 102, 103, None} and len(kept["language"]) == 45
    assert sorted(map(str, kept["lines"])) == sorted(map(str, kept["language"]))
    assert set(kept["near_duplicates"]) >= first | {103, None} and 3 == sum(i == 3 for i in kept["lines"]) + 1
    assert kept["near_duplicates"].count(3) == 1 and len({101, 102} & set(kept["near_duplicates"])) <= 2
    assert set(kept["near_duplicates"]) - set(kept["benchmark"]) == {103}
    placed = [i for r in docs.collect() for i in r.doc_ids]
    assert set(placed) >= first | {None} and 103 not in placed
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0


def test_rows_of_one_id_are_judged_apart(spark):
    rng = random.Random(2)
    text = lambda lang, n=60: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))
    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(["en", "de"] * 15)]
    copied, lone = text("en"), text("de")
    rows += [(50, "12345 !?", "en", "s"), (50, copied, "en", "s"), (None, "98 76", "en", "s"), (None, copied, "en", "s"), (None, lone, "de", "s")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    told = corpus_pipeline.known_language(spark, docs, "")
    assert told.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in told.collect()) == sorted((str(r[0]), r[1]) for r in rows if r[1][0] not in "19")
    left = {(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()}
    assert {(50, copied), (50, "12345 !?"), (None, lone)} <= left and (None, copied) not in left
