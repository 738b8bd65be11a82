"""Quotation linking. All messages are made up for the tests."""

from pyspark.sql import functions as F

from demandspark.llm.quotations import passages, reply_ordered


def test_quote_levels(spark):
    texts = ["a\n> b\n>c\n> > d\n>>> e\n f\ng > h", "", ">", "> a", "no quote"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(passages(F.col("text"))).collect()
    assert [[tuple(p) for p in r[0]] for r in got] == [
        [(0, "a"), (1, "b\nc"), (2, "d"), (3, "e"), (0, " f\ng > h")], [(0, "")], [(1, "")], [(1, "a")], [(0, "no quote")]]


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "user", "Where is the station?\nI have a map."), (1, 1, "user", "A second question, please."),
        (1, 2, "assistant", "> where is  the STATION?\n> I have a map.\nBehind the park."),
        (1, 3, "assistant", "> A second question, please.\nGo on."),
        (1, 4, "user", "> > Where is the station?\n> Behind the park.\nThank you."),
        (1, 5, "user", "> > > Where is the station?\n> > Behind the park.\n> This message was lost.\nStill there?"),
        (1, 6, "user", "> Nobody wrote this.\nHello"), (2, 0, "user", "> Behind the park.\nAnother conversation."),
        (2, 1, "user", None), (2, 2, "user", ""), (None, 3, "user", "> x\ny"), (1, None, None, "z"), (2, 2, "user", ""),
    ]
    chain = [(3, i, "user", (f"> message number {i - 1}\n" if i else "") + f"message number {i}") for i in range(40)]
    messages = spark.createDataFrame([(*r, 0) for r in rows + chain], "conv_id int, turn int, role string, text string, thread int")
    got = [tuple(r) for r in reply_ordered(messages).collect()]
    assert [r for r in got if r[0] == 1 and r[3] is not None] == [
        (1, 0, 0, 0, None, "user", rows[0][3]), (1, 0, 1, 2, 0, "assistant", "Behind the park."), (1, 0, 2, 4, 2, "user", "Thank you."),
        (1, 0, 2, 5, 2, "user", "Still there?"), (1, 1, 0, 1, None, "user", rows[1][3]), (1, 1, 1, 3, 1, "assistant", "Go on."),
        (1, 6, 0, 6, None, "user", "Hello")]
    assert [r[1:5] for r in got if r[0] == 3] == [(0, i, i, i - 1 if i else None) for i in range(40)]
    assert len(got) == len(rows) + 40 and [r[6] for r in got if r[0] == 2] == ["Another conversation.", None, "", ""]
    assert reply_ordered(messages.limit(0)).count() == 0
