"""Near-duplicate groups by SimHash, with a hierarchical index in Gray order.

A fingerprint has one bit for each of 64 positions: whether more than half of a
text's shingle hashes set it. Texts link when their fingerprints differ in few bits.

Distinct fingerprints are sorted by Gray rank, so that neighbours share most bits,
and cut into leaves. A node of the index stands for a run of leaves and keeps the
bits that all fingerprints below it share: ``every`` holds the shared ones,
``some`` is missing the shared zeros. Two nodes cannot hold a link if these shared
patterns already differ in too many bits. The search starts with the pair of the
root and itself and goes down level by level, as joins; a pair that differs too much
is dropped with everything below it. Only the remaining pairs of leaves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.components import connected_components
from linecraft.operators.aggregates import sorted_position
from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table

SEED = 42
BITS = 64
# Hashes whose bits are counted at once; bounds the memory that a long text takes.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of the runs of ``size`` words, repeats included.

    A-Z are folded to a-z; ASCII white space separates words. A text of fewer words
    is one shingle as a whole; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(size, len(words)) - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), COUNTED_AT_ONCE):
        part = zip(starts[at : at + COUNTED_AT_ONCE], ends[at : at + COUNTED_AT_ONCE], strict=False)
        hashes = np.array([digest(line[a:b], SEED) for a, b in part], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` per row, the fingerprint as a signed 64-bit integer."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(x.as_py(), size) for x in batch[1]], np.uint64)
            yield pa.record_batch([batch[0], marks.view(np.int64)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(mark, "doc_id long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit ``code`` in the Gray sequence, where neighbours differ in one
    bit. Ranks are unsigned; the sign bit is flipped so that they sort as signed ones."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def links(distinct: DataFrame, max_bits: int = 2, leaf_rows: int = 1024, fan_out: int = 64) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of column ``fingerprint`` that
    connect all values differing in at most ``max_bits`` bits."""
    ranked = distinct.select("fingerprint", gray_rank(F.col("fingerprint")).alias("rank"))
    placed = sorted_position(ranked, "rank").select("fingerprint", "pos")
    leaves = placed.groupBy(F.expr(f"pos div {leaf_rows}").alias("node")).agg(
        F.collect_list("fingerprint").alias("members"),
        F.expr("bit_and(fingerprint)").alias("every"),
        F.expr("bit_or(fingerprint)").alias("some"),
    )
    leaves = write_intermediate(leaves, "leaves")
    levels = [leaves.select("node", "every", "some")]
    count = leaves.count()
    while count > 1:
        parent = F.expr(f"node div {fan_out}").alias("node")
        above = levels[-1].groupBy(parent).agg(F.expr("bit_and(every)").alias("every"), F.expr("bit_or(some)").alias("some"))
        levels.append(above)
        count = -(-count // fan_out)

    def named(level: DataFrame, side: str) -> DataFrame:
        """A level's nodes as the ``side`` of a pair, with the node above each."""
        columns = [F.col(c).alias(f"{side}_{c}") for c in ("node", "every", "some")]
        return level.select(*columns, F.expr(f"node div {fan_out}").alias(f"{side}_above"))

    # One bits that all of one node share against zero bits that all of the other share.
    near = f"bit_count((a_every & ~b_some) | (b_every & ~a_some)) <= {max_bits}"
    pairs = named(levels[-1], "a").join(named(levels[-1], "b"), F.expr("a_above = b_above"))
    for level in reversed(levels[:-1]):
        left, right = named(level, "a"), named(level, "b")
        half = pairs.select(F.col("a_node").alias("a_above"), "b_node", "b_every", "b_some")
        half = half.join(left, "a_above").where(near).drop("a_above")
        half = half.withColumnRenamed("b_node", "b_above").drop("b_every", "b_some")
        pairs = half.join(right, "b_above").where(near).where("a_node <= b_node")

    def reaching(side: str, other: str) -> Column:
        """The leaf's members that its partner's shared pattern does not rule out."""
        differing = f"bit_count((x & ~{other}_some) | ({other}_every & ~x))"
        return F.expr(f"filter({side}, x -> {differing} <= {max_bits})").alias(side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (np.asarray(batch[side][row].values, np.int64) for side in ("a", "b"))
                yield pa.record_batch(list(connecting(a, b, max_bits)), names=["a", "b"])

    members = {side: leaves.select(F.col("node").alias(f"{side}_node"), F.col("members").alias(side)) for side in ("a", "b")}
    found = pairs.join(members["a"], "a_node").select("b_node", "a_every", "a_some", reaching("a", "b"))
    found = found.where("size(a) > 0").join(members["b"], "b_node").select("a", reaching("b", "a"))
    return found.where("size(b) > 0").mapInArrow(compare, "a long, b long")


def connecting(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links between the values of two leaves to connect all values that are
    near each other: at most one a value."""
    rows, columns = [], []
    for at in range(0, len(a), 256):
        near = np.bitwise_count((a[at : at + 256, None] ^ b[None, :]).view(np.uint64)) <= max_bits
        i, j = np.nonzero(near)
        rows.append(a[i + at])
        columns.append(b[j])
    left, right = np.concatenate(rows), np.concatenate(columns)
    values, at = np.unique(np.concatenate((left, right)), return_inverse=True)
    i, j = at[: len(left)], at[len(left) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def fingerprint_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 3,
    max_bits: int = 2,
    leaf_rows: int = 1024,
    fan_out: int = 64,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    ``fingerprint`` is written as 16 hexadecimal digits (see :func:`fingerprint`).
    ``component_id`` is the smallest id reachable over links, the row's own included.
    Null texts and texts without words have fingerprint zero and link like any other.
    Rows that repeat an id are judged on their own. A null id stays null and names no
    component; a component of null ids only has a null ``component_id``. Other columns
    are ignored, and an empty table gives an empty one.
    """
    marks = write_intermediate(with_fingerprints(docs, id_col, text_col, size), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = connected_components(links(distinct, max_bits, leaf_rows, fan_out))
    joined = joined.withColumnRenamed("node", "fingerprint")
    classes = distinct.join(joined, "fingerprint")
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = classes.join(smallest, "component").select("fingerprint", "component_id")
    alone = distinct.join(joined, "fingerprint", "left_anti").select("fingerprint", F.col("first").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return marks.join(linked.union(alone), "fingerprint").select("doc_id", digits, "component_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents whose fingerprints of 3-word shingles differ in at most
    two bits, directly or in steps."""
    return fingerprint_groups(read_table(spark, tables_dir, "documents", ("doc_id", "text")))
