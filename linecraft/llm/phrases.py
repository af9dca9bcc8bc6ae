"""Phrases whose words stand together more often than by chance.

Runs of words form a weighted graph: a run of the longest length is an edge that leads
from the node of its first words to the node of its last ones, weighted by how often it
occurs. Only these edges are counted in the texts. The count of a shorter phrase is the
flow through its node: the weights of all edges that begin with it, and of the runs
that a piece's end cuts short. A phrase whose whole flow runs along one edge stands on
an unary path; it says nothing that the longer phrase does not say, and is dropped.

A phrase cannot be frequent if two neighbouring words in it are not. So pairs of words
are counted first, by hash, and runs end between the words of a rare pair, too. A bitmap
of fixed size tells the tasks which pairs are frequent. It may take a rare pair for a
frequent one, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.words import MULTIPLIER, hash_words, mix, run_starts, text_bytes
from linecraft.operators.joins import materialize
from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table

# Bytes that end a piece of text, and bytes that separate words inside it.
PIECE_ENDS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
IN_WORD = ~ENDS & ~np.isin(np.arange(256), list(SPACES))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BLOCK_BYTES = 1 << 20
BUCKET = 1 << 15  # bits in one of Spark's bitmaps


@dataclass
class Block:
    """Words of a stretch of texts: ``code`` per word and the word of each code;
    ``text``, the row of each word; ``joined``, whether the next word follows it
    in the same piece."""

    code: np.ndarray
    words: pa.Array
    text: np.ndarray
    joined: np.ndarray

    def pairs(self) -> np.ndarray:
        """Hash of each word with the next one."""
        h = hash_words(self.words).hash[self.code]
        return mix(h * np.uint64(MULTIPLIER) + np.roll(h, -1))


def blocks(texts: pa.Array) -> Iterator[Block]:
    """The words of ``texts``, A-Z folded to a-z, in blocks of about 1 MB. A longer
    text is cut where a piece ends."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(data):
        last = first + BLOCK_BYTES
        while last < len(data):
            text_end = offsets[np.searchsorted(offsets, last)]
            ends = np.flatnonzero(ENDS[data[last : min(text_end, last + BLOCK_BYTES)]])
            if len(ends) or text_end <= last + BLOCK_BYTES:
                last = last + ends[0] if len(ends) else text_end
                break
            last += BLOCK_BYTES
        part = data[first:last]
        inside = IN_WORD[part]
        edges = offsets[(offsets > first) & (offsets < first + len(part))] - first
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if len(start):
            places = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
            words = pa.StringArray.from_buffers(len(start), pa.py_buffer(places), pa.py_buffer(LOWER[part[inside]]))
            coded = words.dictionary_encode()
            text = np.searchsorted(offsets, start + first, side="right") - 1
            piece = np.searchsorted(np.flatnonzero(ENDS[part]), start)
            joined = np.zeros(len(start), bool)
            joined[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
            yield Block(coded.indices.to_numpy(), coded.dictionary, text, joined)
        first = last


def frequent_pairs(texts: DataFrame, min_count: int, bitmap_bits: int) -> np.ndarray:
    """Bitmap of ``2 ** bitmap_bits`` bits, one set for each pair of neighbouring words
    that occurs ``min_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                pair = np.sort(block.pairs()[block.joined])
                at = run_starts(pair)
                yield pa.record_batch([pair[at].view(np.int64), np.diff(at, append=len(pair))], names=["pair", "n"])

    pairs = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("pair", 64 - bitmap_bits) + 1
    parts = (
        pairs.where(F.col("n") >= min_count)
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    found = np.zeros((max(1, (1 << bitmap_bits) // BUCKET), BUCKET // 8), np.uint8)
    for row in parts.toLocalIterator():
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def runs(block: Block, frequent: np.ndarray, bitmap_bits: int, longest: int) -> np.ndarray:
    """For each word, how many words the run that starts there has: ``longest``, or
    fewer where a piece ends or a rare pair follows."""
    bit = block.pairs() >> np.uint64(64 - bitmap_bits)
    goes_on = block.joined & (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    length = np.ones(len(goes_on), np.int64)
    for _ in range(longest - 1):
        length[:-1] = np.where(goes_on[:-1], np.minimum(length[1:] + 1, longest), 1)
    return length


def phrase_counts(texts: DataFrame, longest: int, min_count: int, bitmap_bits: int) -> DataFrame:
    """``(lang, size, phrase, n)`` for all phrases of up to ``longest`` words that occur
    ``min_count`` times or more in a language. The phrase of size 0 is the root of the
    graph: the flow through it counts all words of the language."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, min_count, bitmap_bits))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                length = runs(block, frequent.value, bitmap_bits, longest)
                ends = np.cumsum(length)
                words = np.arange(ends[-1]) - np.repeat(ends - length - np.arange(len(length)), length)
                parts = pa.ListArray.from_arrays(
                    np.concatenate(([0], ends)).astype(np.int32), block.words.take(pa.array(block.code[words]))
                )
                found = pa.table(
                    {"lang": batch["lang"].take(pa.array(block.text)), "size": length.astype(np.int32), "phrase": pc.binary_join(parts, " ")}
                )
                found = found.group_by(["lang", "size", "phrase"]).aggregate([([], "count_all")])
                yield from found.rename_columns(["lang", "size", "phrase", "n"]).to_batches()

    schema = "lang string, size int, phrase string, n long"
    longest_runs = texts.mapInArrow(edges, schema).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    nodes = longest_runs.withColumn("size", F.explode(F.sequence(F.lit(0), "size")))
    nodes = nodes.withColumn("phrase", F.expr("substring_index(phrase, ' ', size)"))
    flow = nodes.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return flow.where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    longest: int = 5,
    min_count: int = 100,
    covered_percent: int = 100,
    per_language: int = 2000,
    bitmap_bits: int = 27,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that
    hold together best.

    Texts are cut into pieces at ``. , ; : ! ?`` and at line ends, and pieces into words
    at spaces and tabs; A-Z are folded to a-z. A phrase of 2 to ``longest`` words that
    occurs ``a >= min_count`` times is cut in two where that gives the lowest score,
    ``floor(1000 * a * n / (l * r))``: ``l`` and ``r`` count the two parts and ``n`` all
    words of the language. Of equal cuts the first counts. Phrases inside a longer one
    that occurs at least ``covered_percent`` percent as often are dropped. The rest is
    ranked by score and by ``a``, both falling, then by the phrase's bytes.

    A null language counts as ``und``; null and empty texts have no words. Every row
    counts, repeated ones too. Other columns are ignored. The result has at most
    ``per_language`` rows a language, and none for an empty table.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = write_intermediate(phrase_counts(texts, longest, min_count, bitmap_bits), "phrase-counts")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    def counted(part: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns(
        {
            "left": F.expr("substring_index(phrase, ' ', k)"),
            "right": F.expr("substring_index(phrase, ' ', k - size)"),
        }
    )
    # Products of counts may pass 64 bits, so they are decimals.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"])
    # Broadcast if small, since a join by language would put each language into one task.
    totals, _ = materialize(counts.where("size = 0").select("lang", "n"))
    cuts = cuts.join(totals.join_side(), "lang")
    cuts = cuts.withColumns({"top": (F.col("a") * 1000).cast("decimal(19,0)") * wide("n"), "bottom": wide("l") * wide("r")})
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest)

    inner = phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = inner.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("along"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"along IS NULL OR 100 * along < {covered_percent} * a")
    )

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents", ("lang", "text")))
