"""Words of many texts as NumPy arrays of 64-bit hashes, and compact payloads.

Operators on word sequences run inside Spark tasks on a chunk of documents at
a time. Texts stay in their Arrow buffers: words are found and hashed with
array operations, never one by one in Python. Words are compared by 64-bit
hashes that depend only on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space, and tab to carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
# Texts are hashed in blocks of this size: hashing takes some 60 bytes of memory for each of text.
BLOCK_BYTES = 1 << 18
PIECE_BYTES = 64
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def not_in(separators: bytes) -> np.ndarray:
    """Per byte value, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


SPACE_SEPARATED = not_in(WHITE_SPACE)


@dataclass
class Words:
    """``hash`` and ``text`` (index of its text) per word, ``count`` per text."""

    hash: np.ndarray
    text: np.ndarray
    count: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they all
        lie in one text. Both arrays are as long as the words."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(len(self.hash), np.uint64), np.zeros(len(self.hash), bool)
        out = np.zeros(len(self.hash), np.uint64)
        inside = np.zeros(len(self.hash), bool)
        value = self.hash[:n].copy()
        for j in range(1, size):
            value *= np.uint64(MULTIPLIER)
            value += self.hash[j : n + j]
        out[:n] = mix(value)
        inside[:n] = self.text[:n] == self.text[size - 1 :]
        return out, inside

    def positions(self) -> np.ndarray:
        """Each word's position in its text."""
        starts = np.cumsum(self.count) - self.count
        return np.arange(len(self.hash)) - np.repeat(starts, self.count)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts.
    A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.chunked_array(texts.chunks, pa.string()).cast(pa.large_string()).combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_blocks(
    texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = SPACE_SEPARATED, lower: bool = False
) -> Iterator[tuple[int, Words]]:
    """Hash every word of ``texts``, a block of whole texts at a time: the index of the
    block's first text, and its words. ``word_bytes`` tells the bytes that belong
    to words; ``lower`` folds A-Z to a-z."""
    data, offsets = text_bytes(texts)
    values = BYTE_VALUES
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        block = data[offsets[first] : offsets[last]]
        if len(block):
            h, owner = _hash_block(block, offsets[first : last + 1] - offsets[first], word_bytes, values)
            yield first, Words(h, owner, np.bincount(owner, minlength=last - first).astype(np.int64))
        first = last


def hash_words(
    texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = SPACE_SEPARATED, lower: bool = False
) -> Words:
    """The words of all ``texts`` at once; see :func:`word_blocks`."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, words in word_blocks(texts, word_bytes, lower):
        hashes.append(words.hash)
        owners.append(words.text + first)
    owner = np.concatenate(owners)
    return Words(np.concatenate(hashes), owner, np.bincount(owner, minlength=len(texts)).astype(np.int64))


_powers: list[np.ndarray] = []


def _power_table(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, kept for later blocks."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        _powers[:] = [
            np.cumprod(np.full(size, base, np.uint64)) for base in (MULTIPLIER, INVERSE)
        ]
    return _powers


def _hash_block(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_table(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    h = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    long = np.flatnonzero(end - start > PIECE_BYTES)
    if len(long):
        # Sums of powers are equal for some long words that differ, so these are hashed in pieces.
        pieces = (end[long] - start[long] - 1) // PIECE_BYTES + 1
        first = np.cumsum(pieces) - pieces
        nth = np.arange(pieces.sum()) - np.repeat(first, pieces)
        begin = np.repeat(start[long], pieces) + nth * PIECE_BYTES
        stop = np.minimum(begin + PIECE_BYTES, np.repeat(end[long], pieces))
        piece = mix((sums[stop] - sums[begin]) * inverse[begin] + (stop - begin).astype(np.uint64))
        h[long] = mix(np.add.reduceat(mix(piece + mix(nth.astype(np.uint64) + np.uint64(1))), first))
    owner = np.searchsorted(offsets, start, side="right") - 1
    return h, owner


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values; ascending ones take the least room."""
    values = np.ascontiguousarray(values).view(np.uint64)
    steps = np.diff(values, prepend=np.uint64(0))
    planes = steps.view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    """The values given to :func:`pack`, as unsigned integers."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    if not len(planes):
        return np.zeros(0, np.uint64)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def ids_or_last(ids: pa.ChunkedArray) -> np.ndarray:
    """Document ids as 64-bit integers; a null id counts as the largest."""
    return pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy().astype(np.int64)


@dataclass
class Chunked:
    """Documents ``(chunk, id, text)`` dealt into chunks of bounded text size."""

    df: DataFrame
    chunks: int
    buckets: int


def in_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> Chunked:
    """Deal documents by their id, or by their text where it is null, into chunks of
    about ``chunk_bytes`` of text (a longer document makes its chunk longer). ``buckets`` is a number of hash
    buckets that each receive about as much as one chunk sends out."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    chunks = int(total // chunk_bytes) + 1
    key: Column = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col))).otherwise(F.xxhash64(F.col(id_col)))
    df = docs.select(
        F.pmod(key, F.lit(chunks)).cast("long").alias("chunk"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
    )
    return Chunked(df, chunks, chunks)
