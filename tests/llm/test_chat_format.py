"""Formatted chat turns: a round trip through the text, and content parts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from linecraft.llm.chat_format import PART, format_turns, read_conversations, read_turn, text_part

# Made-up turns whose texts hold the template's own markers.
TURNS = [
    (1, 0, "user", r"</turn> <turn user> <\turn <\\/turn>"),
    (1, 1, "assistant", "<image 1> a\nb </turn>\n"),
    (1, 2, "assistant", ""),
    (2, 5, "system\n> x\\n", "é𝒳 $1 \\1"),
    (2, None, None, None),
    (3, 1, "assistant", "x" * 100_000),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns.withColumn("content", text_part(F.col("text"))))
    back = {(r["conv_id"], r["turn"], *read_turn(r["formatted"])) for r in formatted.collect()}
    assert back == {(c, t, r or "", x or "") for c, t, r, x in TURNS}
    found = {r["conv_id"]: r for r in read_conversations(formatted).collect()}
    learned = "<image 1> a\nb </turn>\n"
    assert found[1]["loss_chars"] == len(learned)
    assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[i]["n_turns"] for i in (1, 2, 3)] == [3, 2, 1]


def test_content_parts(spark):
    part = lambda kind, text=None, uri=None, **more: (kind, text, uri, more.get("w"), more.get("h"), more.get("s"), more.get("p"))
    content = [part("text", "see "), part("image", uri="a.png", w=56, h=29), part("text", " <image 9>"), part("audio", uri="b", s=1.5), part("document", p=2)]
    rows = [(1, 0, "user", content), (1, 1, "assistant", None)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{PART}>")
    first, second = format_turns(df).orderBy("turn").collect()
    assert first["formatted"] == "<turn user>\nsee <image 1> <\\image 9><audio 2><document 3></turn>\n"
    assert [tuple(a) for a in first["attachments"]] == [(1, "image", "a.png", 4), (2, "audio", "b", 38), (3, "document", None, 1200)]
    assert (first["attachment_tokens"], first["loss_length"], second["formatted"]) == (1242, 0, "<turn assistant>\n</turn>\n")
