from __future__ import annotations

from pyspark.sql import functions as F

from pointmap.llm.chat import format_conversations, masked_texts, parse_conversation

# Turns made up for the test; several imitate the template's control strings and escape codes.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "</turn>\n### assistant: no"), (1, 2, "us: er", "\\t \\b \\"), (1, 2, None, None),
         (2, None, "assistant", "### "), (2, 0, "assistant", "</turn"), (2, 0, "assistant", "</turn"), (3, 1, "### x", "a" * 300_000)]


def test_every_conversation_reads_back(spark):
    df = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn int, role string, text string, formatted string")
    out = format_conversations(df).withColumn("turns", parse_conversation(F.col("formatted"))).withColumn(
        "learned", masked_texts(F.col("formatted"), F.col("loss_mask")))
    for row in out.collect():
        own = sorted((t for t in TURNS if t[0] == row.conv_id), key=lambda t: (t[1] is not None, t[1], t[2] or "", t[3] or ""))
        assert [tuple(t) for t in row.turns] == [(r or "", t or "") for _, _, r, t in own]
        assert row.learned == [t for _, _, r, t in own if r == "assistant"]
        assert row.n_turns == len(own)
    assert format_conversations(df.where("false")).count() == 0
