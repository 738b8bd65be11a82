"""Conversations put in reply order by what their messages quote.

Lines that begin with ">" quote another message, ">>" what that message quoted
itself, and so on.  A quoted passage is looked up among the passages that other
messages of the conversation wrote themselves; the first message that wrote it
is the original.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import durable


def passages(text: Column, levels: str = "passages") -> Column:
    """The text as runs of lines of one quote level: array of (level, text)."""
    def runs(lines: Column) -> Column:
        first = lambda i: (i == 0) | (F.get(lines, i)["level"] != F.get(lines, i - 1)["level"])
        starts = F.filter(F.transform(lines, lambda _, i: i), first)
        # The one-element array works out the starts once, not once for each run.
        return F.transform(F.array(F.struct(starts.alias("at"))), lambda s: F.transform(s["at"], lambda a, k: F.struct(
            F.get(lines, a)["level"].alias("level"),
            F.array_join(F.slice(lines, a + 1, F.coalesce(F.get(s["at"], k + 1), F.size(lines)) - a)["text"], "\n").alias("text"))))[0]

    marks = lambda line: F.regexp_extract(line, "^[ \\t]*>[ \\t>]*", 0)
    parsed = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(marks(line), "[ \\t]", "")).alias("level"),
        F.substring(line, F.length(marks(line)) + 1, F.length(line)).alias("text")))
    return F.transform(F.array(F.struct(parsed.alias("lines"))), lambda x: runs(x["lines"]))[0]


def passage_key(text: Column) -> Column:
    """Hash of a passage without regard to case, punctuation and line breaks; null without letters or digits."""
    plain = F.trim(F.lower(F.regexp_replace(text, "[^\\p{L}\\p{N}]+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def link_quotations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", text_col: str = "text") -> DataFrame:
    """(conv, turn, parent, level) of every message that quotes an earlier one.

    The parent is the original of the least nested quotation that has one, of
    several the longest: a message whose direct original is lost hangs on to
    the next one up.
    """
    parts = durable(messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(text_col).alias("text"))
                    .where("conv is not null and turn is not null and text is not null")
                    .select("conv", "turn", F.explode(passages(F.col("text"))).alias("p"))
                    .select("conv", "turn", F.col("p.level").alias("level"), F.col("p.text").alias("text")))
    # A passage can be quoted whole or by single lines.
    pieces = (parts.select("conv", "turn", "level", F.explode(F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))).alias("piece"))
              .select("conv", "turn", "level", F.length("piece").alias("size"), passage_key(F.col("piece")).alias("key"))
              .where("key is not null"))
    originals = pieces.where("level = 0").groupBy("conv", "key").agg(F.min("turn").alias("parent"))
    quoted = pieces.where("level > 0").groupBy("conv", "turn", "key").agg(F.min("level").alias("level"), F.max("size").alias("size"))
    best = F.min_by("parent", F.struct("level", -F.col("size"), "parent"))
    return (quoted.join(originals, ["conv", "key"]).where("parent < turn")
            .groupBy("conv", "turn").agg(best.alias("parent"), F.min("level").alias("level")))


def threads(links: DataFrame) -> DataFrame:
    """(conv, turn, parent, thread, depth): the message at the top of each linked
    message's replies and its distance.

    Each pass doubles the steps made; messages that have reached the top take
    no part in the next.
    """
    now = durable(links.select("conv", "turn", "parent", F.col("parent").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open")))
    while now.where("open").limit(1).count():
        above = now.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("further"), F.col("depth").alias("more"),
                           F.col("open").alias("goes_on"))
        moved = now.where("open").join(above, ["conv", "thread"], "left").select(
            "conv", "turn", "parent", F.coalesce("further", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("goes_on", F.lit(False)).alias("open"))
        now = durable(now.where("not open").unionByName(moved))
    return now.drop("open")


def reply_ordered(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages in reply order, without what they quote.

    Returns (conv_id, thread, depth, turn, parent, role, text), sorted by the
    first four: thread is the turn of the message that a chain of replies began
    with, and every message comes after the one it answers.  Messages that
    quote nothing known begin threads.  Null texts stay null; messages without
    a conversation or turn stay as they are; repeated rows are each returned.
    """
    linked = threads(link_quotations(messages, conv_col, turn_col, text_col))
    own = F.filter(passages(F.col(text_col)), lambda p: p["level"] == 0)
    text = F.trim(F.array_join(F.transform(own, lambda p: p["text"]), "\n"))
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                           F.when(F.instr(text_col, ">") > 0, text).otherwise(F.col(text_col)).alias("text"))
    return (rows.join(linked, ["conv", "turn"], "left")
            .select(F.col("conv").alias("conv_id"), F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "turn", "parent", "role", "text")
            .orderBy("conv_id", "thread", "depth", "turn"))
