"""Line de-duplication against brute force."""

import random

from pyspark.sql import functions as F

from demandspark.llm.line_dedup import _segment_keys, dedup_lines, edit_distance_within, near_lines


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        i, kind = rng.randrange(len(line) + 1), rng.random()
        line = line[:i] + (rng.choice("abcé😀") if kind < 0.7 else "") + line[i + (kind > 0.35):]
    return line


def lines_with_copies(rng, n):
    out = set()
    for _ in range(n):
        line = "".join(rng.choice("abcd ") for _ in range(rng.randint(9, 24)))
        out |= {line, *(edited(rng, line, rng.randint(1, 4)) for _ in range(5))}
    return sorted(x for x in out if len(x) >= 6)


def test_edit_distance(spark):
    rng = random.Random(2)
    pairs = [("", ""), ("", "ab"), ("ab", ""), ("abc", ""), ("aé😀", "aé"), ("aaaa", "aaaa")]
    for line in lines_with_copies(rng, 30):
        pairs += [(line, edited(rng, line, k)) for k in range(4)]
    df = spark.createDataFrame(pairs, "a string, b string")
    for most in (1, 2):
        got = df.select("a", "b", edit_distance_within(F.col("a"), F.col("b"), most)).collect()
        assert [r[2] for r in got] == [d if (d := levenshtein(r[0], r[1])) <= most else None for r in got]


def test_join_finds_every_pair(spark):
    lines = lines_with_copies(random.Random(4), 40)
    df = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    for most in (1, 2):
        got = {(min(a, b), max(a, b)): d for a, b, d in near_lines(df, most).collect()}
        want = {(i, j): d for i in range(len(lines)) for j in range(i + 1, len(lines))
                if (d := levenshtein(lines[i], lines[j])) <= most}
        assert got == want and want
        crowded = {(min(a, b), max(a, b)): d for a, b, d in near_lines(df, most, crowd=1).collect()}
        assert crowded == want


def test_few_keys_for_each_line(spark):
    # The keys of all lines are shuffled, so their number decides what the join costs.
    lines = spark.range(32, 112).selectExpr("repeat('x', cast(id as int)) AS line")
    keys = lines.select(F.inline(_segment_keys(F.col("line"), F.length("line"), 2))).where("key is not null")
    assert keys.count() <= 5 * lines.count()


def test_documents_lose_repeats_only(spark):
    line = "The quick brown fox jumps over the lazy dog again and again."
    near = line.replace("quick", "quack")
    other = "A line that only one of these documents has, long enough to count."
    rows = [
        (1, f"{line}\nshort\nshort\n{other}\n", "a"),
        (2, f"short\n{line}\n", "b"),             # an exact repeat
        (3, f"{near}\nshort", None),              # a near one
        (4, f"{other}!!!!\n{other}!!!!", "d"),    # four edits away, repeated in itself
        (5, None, "e"), (6, "", "f"), (7, "\n\n", "g"),
        (8, f"{near}", "h"),                      # repeats document 3
        (None, line, "i"), (2, f"short\n{line}\n", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    out = dedup_lines(docs)
    assert out.columns == ["doc_id", "text", "first", "exact_lines", "near_lines"]
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=str) == sorted([
        (1, f"{line}\nshort\nshort\n{other}\n", "a", 0, 0), (2, "short\n", "b", 1, 0), (3, "short", None, 0, 1),
        (4, f"{other}!!!!", "d", 0, 0), (5, None, "e", 0, 0), (6, "", "f", 0, 0), (7, "\n\n", "g", 0, 0),
        (8, "", "h", 1, 0), (None, line, "i", 0, 0), (2, "short\n", "b", 1, 0)], key=str)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_exact_repeats_of_short_lines_go(spark):
    short, sentence = "Released under the MIT License.", "这个句子很短。"
    rows = [(1, f"{short}\n{sentence}\n}}\nread on\n目录"), (2, f"{short}\nmore\n}}\nread on\n目录"), (3, f"{sentence}\nmore\nmore"),
            (4, "Released under the MIT Licence."), (5, "one two three\none two three")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [
        (1, rows[0][1], 0, 0), (2, "more\n}\nread on\n目录", 1, 0), (3, "more\nmore", 1, 0),
        (4, "Released under the MIT Licence.", 0, 0), (5, "one two three", 0, 0)]


def kept_in_order(docs):
    """Texts left if lines are taken one by one, by document and place."""
    kept, out = [], {}
    for doc, text in sorted(docs):
        left = []
        for line in text.split("\n"):
            if all(levenshtein(line, x) > 2 for x in kept):
                kept.append(line)
                left.append(line)
        out[doc] = "\n".join(left)
    return out


def test_a_line_goes_only_for_one_that_stays(spark):
    line = "Dear customer number {}, your order has been sent to you today."
    chain = [(i, line.format(x)) for i, x in enumerate(["AAAA", "BBAA", "BBBB", "CCBB", "CCCC"])]
    rng = random.Random(5)
    mixed = [(i, "\n".join(line.format("".join(rng.choice("ABC") for _ in range(5))) for _ in range(6))) for i in range(12)]
    for rows in (chain, mixed):
        got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.text for r in got} == kept_in_order(rows)


def test_extra_columns_keep_their_values(spark):
    rows = [(1, "one two three", "x", 7), (2, "one two three\nmore", "y", 8)]
    out = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, exact_lines string, pos int"))
    assert out.columns == ["doc_id", "text", "exact_lines", "pos", "exact_lines_", "near_lines"]
    assert sorted(map(tuple, out.collect())) == [(1, "one two three", "x", 7, 0, 0), (2, "more", "y", 8, 1, 0)]
