"""Lines that repeat across documents, exactly or within a few edits.

Lines of neighbouring lengths are cut in the same places into ``max_edits`` + 1
segments.  Two lines within ``max_edits`` edits share one of them: the first,
the last counted from the end, or one between, at most a few places apart.
Lines that meet at a segment are verified by their edit distance.  Only built-in
functions run.

A line is known by the 64-bit hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandspark.llm.components import durable

#: So many neighbouring lengths are cut alike.
LENGTHS = 16
#: Three words; where scripts put no space between words, two characters count as one.
THREE_WORDS = (r"(?:(?:[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,2}+"
               r"|[\p{L}\p{M}\p{N}'’]++)[^\p{L}\p{M}\p{N}'’]*+){3}")


def _pieces(n: Column, max_edits: int) -> list[tuple[Column, int, Column, Column, Column]]:
    """(base, segment, start, length, valid) of the pieces by which a string of
    ``n`` characters is found.

    ``base`` is the least length that is cut alike.  Strings a little longer than
    the others of a base are cut in its places as well as in their own.
    """
    shifts = max(0, max_edits - 1)  # if the first and last segment have an edit each, so many at most lie before another
    pieces = []
    for below in range(2 + shifts // LENGTHS):
        base = ((n / LENGTHS).cast("int") - below) * LENGTHS
        length = F.greatest(F.lit(0), ((base - shifts * shifts) / (max_edits + 1)).cast("int"))
        starts = [(0, F.lit(0)), (max_edits, n - length)]
        starts += [(i, length * i + shifts * (i - 1) + shift) for i in range(1, max_edits) for shift in range(max_edits)]
        pieces += [(base, i, start, length, n < base + LENGTHS + max_edits) for i, start in starts]
    return pieces


def _segment_keys(line: Column, n: Column, max_edits: int) -> Column:
    """Array of (key, span): the hash of each piece and its number in ``_pieces``."""
    return F.array(*(
        F.when(valid, F.struct(F.xxhash64(F.substring(line, start + 1, length), base, F.lit(i)).alias("key"), F.lit(number).alias("span")))
        for number, (base, i, start, length, valid) in enumerate(_pieces(n, max_edits))))


def edit_distance_within(a: Column, b: Column, max_edits: int) -> Column:
    """Edit distance of two strings if it is ``max_edits`` or less, else null."""
    distance = F.levenshtein(a, b, max_edits)
    return F.when(distance >= 0, distance)


def _meetings(keys: DataFrame, sized: DataFrame) -> DataFrame:
    """The rows of ``keys`` (id, key, span) whose key several have, with their
    lines and the number of those rows."""
    # Almost every key has one line only; the others go on, with their texts.
    met = keys.withColumn("crowd", F.count("*").over(Window.partitionBy("key"))).where("crowd > 1")
    return met.join(sized, "id")


def _meet_again(crowded: DataFrame, max_edits: int) -> DataFrame:
    """The lines that share a segment, brought together by one more segment of
    what is left of them without it."""
    rests = crowded.select("id", F.col("key").alias("outer"), F.concat(
        F.expr("substring(line, 1, start)"), F.expr("substring(line, start + length + 1)")).alias("rest"))
    keys = (rests.select("id", "outer", F.inline(_segment_keys(F.col("rest"), F.length("rest"), max_edits)))
            .where("key is not null").select("id", F.xxhash64("outer", "key").alias("key"), "span").distinct())
    return durable(_meetings(keys, crowded.select("id", "line", "n").distinct()))


def near_lines(lines: DataFrame, max_edits: int = 2, crowd: int = 2000) -> DataFrame:
    """Pairs of different lines within ``max_edits`` edits: (id, other, distance).

    ``lines`` has the texts: id, line; rows with the same id have the same line.
    Where more than ``crowd`` lines meet at a segment, such as a common opening,
    they are not all compared: what is left of them without it must be within
    ``max_edits`` edits as well, so they meet again at a segment of the rest.
    """
    # One row for each id, dealt out by it, so that the texts need not move again to join those that meet.
    sized = lines.select("id", "line").dropDuplicates(["id"]).withColumn("n", F.length("line"))
    keys = sized.select("id", F.inline(_segment_keys(F.col("line"), F.col("n"), max_edits))).where("key is not null")
    names = ("base", "segment", "start", "length")
    piece = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(names, p))) for p in _pieces(F.col("n"), max_edits)))[F.col("span")]
    first = durable(_meetings(keys, sized).withColumn("piece", piece).select("id", "key", "crowd", "line", "n", "piece.*"))
    crowded = first.where(F.col("crowd") > crowd)
    full = first.select("key", "base", "segment", "length", "id", "line", "n")
    if not crowded.isEmpty():
        # They count wherever they meet: no line is as long as this base.
        again = _meet_again(crowded, max_edits).select("key", F.lit(1 << 30).alias("base"), F.lit(0).alias("segment"), F.lit(0).alias("length"), "id", "line", "n")
        full = first.where(F.col("crowd") <= crowd).select(*full.columns).unionByName(again)
    # Both sides have the same columns, so they are dealt out once.
    a, b = (lambda name, side=side: F.col(f"{side}.{name}") for side in "ab")
    met = [a(name) == b(name) for name in ("key", "base", "segment", "length")]
    # A pair counts for the base of its shorter line; with the same beginning it met there already.
    start = lambda side: F.substring(side("line"), F.lit(1), a("length"))
    new = (a("base") + LENGTHS > F.least(a("n"), b("n"))) & ((a("segment") == 0) | (start(a) != start(b)))
    distance = edit_distance_within(a("line"), b("line"), max_edits)
    return (full.alias("a").join(full.alias("b"), met)
            .where((a("id") > b("id")) & (F.abs(a("n") - b("n")) <= max_edits) & new & distance.isNotNull())
            .select(a("id").alias("id"), b("id").alias("other"), distance.alias("distance")).distinct())


def _counts(line: Column, min_chars: int) -> Column:
    """Whether a line has enough content for its repeats to go."""
    return (F.length(line) >= min_chars) | line.rlike(THREE_WORDS)


def lines_to_drop(pairs: DataFrame) -> DataFrame:
    """(id): what goes if lines are taken in order and one stays unless a line
    that stayed before it is near.

    ``pairs`` has (early, late), the near lines in their order.  Each pass
    settles the lines that no open one precedes, so there are as many passes as
    lines that stay follow one another in the longest chain.
    """
    open_pairs = durable(pairs.select("early", "late").distinct())
    dropped = open_pairs.select(F.col("late").alias("id")).limit(0)
    while not open_pairs.isEmpty():
        preceded = open_pairs.select(F.col("late").alias("early"))
        now = durable(open_pairs.join(preceded, "early", "left_anti").select(F.col("late").alias("id")).distinct())
        dropped = dropped.unionByName(now)
        open_pairs = durable(open_pairs.join(now.withColumnRenamed("id", "late"), "late", "left_anti")
                             .join(now.withColumnRenamed("id", "early"), "early", "left_anti"))
    return dropped


def repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 32,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that each text repeats from earlier ones: (doc, body, gone), where
    body is the text's hash and gone has (pos, id, exact): the line's place from
    0, its hash, and whether an earlier document has it word for word.

    Earlier is the document with the smaller id, and in one document the upper
    line.  A near repeat goes only if the line it is near to stays.  Lines
    shorter than ``min_chars`` characters count word for word only, as two edits
    may change what they say; those that have fewer than three words as well
    never count.
    """
    # Hashed before the lines are parted: beside them, the text would be hashed for each of its lines.
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("body"), F.split(text_col, "\n").alias("lines"))
             .select("doc", "body", F.posexplode("lines").alias("pos", "line"))
             .where(_counts(F.col("line"), min_chars)).withColumn("id", F.xxhash64("line")))
    places = durable(lines.select("doc", "body", "pos", "id"))
    near = durable(near_lines(lines.where(F.length("line") >= min_chars), max_edits))
    ends = near.select("id").unionByName(near.select(F.col("other").alias("id"))).distinct()
    # Of all lines, only those that several documents have or that are near others go on.
    marked = durable(places.groupBy("id").agg(F.min(F.struct("doc", "pos", "id")).alias("place"), F.max("doc").alias("last"))
                     .join(ends.withColumn("end", F.lit(True)), "id", "left").where("place.doc != last or end"))
    order = marked.where("end").select("id", "place")
    placed = (near.join(order, "id").withColumnRenamed("place", "own_place")
              .join(order.withColumnRenamed("id", "other"), "other"))
    dropped = lines_to_drop(placed.select(F.least("place", "own_place")["id"].alias("early"),
                                          F.greatest("place", "own_place")["id"].alias("late")))
    marked = (marked.select("id", F.col("place.doc").alias("first"), "last")
              .join(dropped.withColumn("near", F.lit(True)), "id", "left").where("first != last or near"))
    exact = F.col("doc") != F.col("first")
    return (places.join(marked, "id").where(exact | F.col("near"))
            .groupBy("doc", "body").agg(F.collect_set(F.struct("pos", "id", exact.alias("exact"))).alias("gone")))


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 32,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that an earlier document, or the same one further
    up, has already: all columns, the text changed, and (exact_lines,
    near_lines), the numbers of different lines that went.  Where ``docs`` has
    columns of these names, they stay and the new ones end in an underscore.

    Every row stays, with an empty text if all its lines were repeats; null
    texts stay null.  Rows with the same id count as one document.  A document
    with a null id loses only lines that it repeats itself.
    """
    repeated = repeated_lines(docs, max_edits, min_chars, id_col, text_col).select(
        F.col("doc").alias("__doc"), F.col("body").alias("__body"), F.col("gone").alias("__gone"))
    lines = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone.pos"))
    # The one-element array splits the text once, not once for each line.
    picked = F.transform(F.array(F.struct(lines.alias("lines"), left.alias("left"))),
                         lambda t: F.transform(t["left"], lambda i: F.get(t["lines"], i)))[0]
    kept = F.when(F.col("__doc").isNull(), lines).otherwise(picked)
    # Lines of little content may repeat: their place in front makes each different.
    placed = F.transform(kept, lambda x, i: F.concat(F.lpad(F.when(_counts(x, min_chars), 0).otherwise(i + 1).cast("string"), 10, " "), x))
    text = F.array_join(F.transform(F.array_distinct(placed), lambda x: F.substring(x, 11, F.length(x))), "\n")
    number = lambda which: F.coalesce(F.size(F.array_distinct(F.transform(F.filter("__gone", which), lambda g: g["id"]))), F.lit(0))
    new = {name: F.when(F.col("__doc").isNull(), 0).otherwise(number(which)) for name, which in (
        ("exact_lines", lambda g: g["exact"]), ("near_lines", lambda g: ~g["exact"]))}
    taken = {c.lower() for c in docs.columns}
    same = (F.col(id_col).cast("long") == F.col("__doc")) & (F.xxhash64(text_col) == F.col("__body"))
    return (docs.join(repeated, same, "left").withColumn(text_col, text)
            .withColumns({f"{name}_" if name in taken else name: c for name, c in new.items()})
            .drop("__doc", "__body", "__gone"))
