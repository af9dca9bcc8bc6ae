"""Chat turns with typed content parts as text with a loss mask.

A turn becomes ``<turn ROLE>``, its content and ``</turn>``. A visitor flattens
the content: text parts stay text, while image, audio and document parts become
numbered placeholders, with a reference to the attachment and the number of
tokens that it will take up. Where a text holds one of the template's own
markers, a backslash is put behind its ``<``, which reading back removes.

Every turn is formatted by itself, so formatting needs no shuffle and a
conversation of any length is written in pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = "turn|image|audio|document"
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<number:int,type:string,uri:string,tokens:long>"


class PartVisitor:
    """Handles each type of content part as Spark expressions.

    ``visit_<type>`` returns the number of tokens that an attachment expands to;
    text parts are kept as text. Subclass it to change a rate or to add a type.
    """

    attachments = ("image", "audio", "document")
    patch_pixels = 28
    tokens_per_second = 25
    tokens_per_page = 600

    def visit_image(self, part: Column) -> Column:
        across = F.ceil(part["width"] / self.patch_pixels)
        return across * F.ceil(part["height"] / self.patch_pixels)

    def visit_audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return part["pages"] * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """``(text, type, uri, tokens)`` of one part; ``type`` is null for text.
        A part of unknown type keeps its text."""
        kind, tokens = F.lit(None).cast("string"), F.lit(None).cast("long")
        for name in self.attachments:
            own = part["type"] == name
            kind = F.when(own, F.lit(name)).otherwise(kind)
            count = F.coalesce(getattr(self, f"visit_{name}")(part).cast("long"), F.lit(0))
            tokens = F.when(own, count).otherwise(tokens)
        text = F.when(kind.isNull(), escape(F.coalesce(part["text"], F.lit("")))).otherwise("")
        return F.struct(text.alias("text"), kind.alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def escape(text: Column) -> Column:
    """``text`` with a backslash more behind the ``<`` of each template marker."""
    return F.regexp_replace(text, rf"<(\\*+)(/?(?:{MARKERS}))", r"<\\$1$2")


def text_part(text: Column) -> Column:
    """Content of one text part."""
    blank = F.lit(None)
    fields = [F.lit("text"), F.coalesce(text, F.lit("")), *[blank] * 5]
    names = ("type", "text", "uri", "width", "height", "seconds", "pages")
    return F.array(F.struct(*(f.alias(n) for f, n in zip(fields, names, strict=True))).cast(PART))


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format each row of ``turns`` (``conv_id, turn, role, content``).

    Adds to ``conv_id`` and ``turn``: ``formatted``; ``loss_start`` and
    ``loss_length``, the code points of it that count for the loss (the content
    of an assistant's turn, else none); ``attachments`` in their order, numbered
    within the turn; and ``attachment_tokens``. Null or empty content gives an
    empty turn, a null role an empty role. Other columns are dropped.
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(F.coalesce("content", F.array().cast(f"array<{PART}>")), visitor.visit)
    seen = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    found = F.filter("parts", lambda p: p["type"].isNotNull())
    numbered = F.transform(
        found, lambda p, i: F.struct((i + 1).alias("number"), p["type"], p["uri"], p["tokens"]).cast(ATTACHMENT)
    )
    number = lambda i: F.size(F.filter(F.slice("parts", 1, i + 1), lambda p: p["type"].isNotNull()))
    flat = F.transform(
        "parts",
        lambda p, i: F.when(p["type"].isNull(), p["text"]).otherwise(
            F.concat(F.lit("<"), p["type"], F.lit(" "), number(i).cast("string"), F.lit(">"))
        ),
    )
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    out = seen.withColumns(
        {"body": F.array_join(flat, ""), "head": F.concat(F.lit("<turn "), role, F.lit(">\n")), "attachments": numbered}
    )
    return out.select(
        "conv_id",
        "turn",
        F.concat("head", "body", F.lit("</turn>\n")).alias("formatted"),
        F.length("head").alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length("body")).otherwise(0).alias("loss_length"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


TURN = re.compile(r"<turn ([^\n]*)>\n(.*)</turn>\n", re.DOTALL)
ESCAPED = re.compile(rf"<\\(\\*)(/?(?:{MARKERS}))")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, body = TURN.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), unescape(body)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation with what its formatted turns say, read back:
    number of turns, SHA-256 of all roles and texts, and length and SHA-256 of
    the text under the loss mask.

    Turns are read in order, one after the other, so a conversation of any length
    takes little memory; a digest over all of its text cannot be split. Turns with
    equal numbers are ordered by their formatted text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, state = None, None
        for batch in batches:
            for conv_id, text, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append(_digest(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = read_turn(text)
                learned = unescape(text[start : start + length])
                state[0] += 1
                state[1].update(f"{role}\n{body}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            if len(rows) >= 10_000:
                yield _table(rows)
                rows = []
        if state is not None:
            rows.append(_digest(current, state))
        if rows:
            yield _table(rows)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(read, DIGESTS)


def _digest(conv_id: int | None, state: list) -> tuple:
    turns, whole, loss_chars, loss, chars = state
    return conv_id, turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
