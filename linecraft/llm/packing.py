"""Packing of tokenised documents into sequences of a fixed length.

Each document's full windows become sequences of their own. What is left of the
documents is balanced over as few windows as can hold it, by Karmarkar-Karp
multiway differencing: every piece starts as a partition of its own with one
loaded window; the two partitions with the largest imbalance are merged again
and again, the fullest windows of one meeting the emptiest of the other. If a
window then exceeds the capacity, one more window is added and the pieces are
balanced anew.

Packing needs no shuffle: each task balances its own documents in groups of
bounded size, so padding stays below one window in ``group_windows`` or so.
"""

from __future__ import annotations

import base64
import functools
import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.sources.tables import read_table

# The split of byte-level BPE into words, numbers, punctuation and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def load_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids in the byte-level BPE vocabulary in ``folder``,
    special tokens included.

    The faster of two libraries encodes all texts but those with such long white space
    that its pattern search gives up; the other one encodes these to the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @functools.cache
    def thorough() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, TOKENIZER))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(thorough().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    max_piece: int = 256,
    group_windows: int = 256,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Cut the token ids of all documents into pieces of packed sequences.

    A document's ids are those of its text and ``end_id``; a null text counts as
    empty, and the string of a special token becomes that token's id. One row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``tokens`` (its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Pieces fill a
    sequence from 0 without gaps, up to ``capacity`` ids. What a document has
    besides full windows is cut into pieces of ``max_piece`` ids at most; small
    pieces balance better. Rows with equal or null ids are documents of their
    own. ``tokenizer_dir`` defaults to ``TOKENIZER_DIR`` in each task's
    environment. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        rest: list[tuple] = []
        waiting = size = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = encode(text.as_py() or "")
                ids = np.append(ids, end_id).astype("<u4")
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, ids[start : start + capacity], len(ids), sequence, 0))
                    sequence += 1
                size += full
                for start in range(full, len(ids), max_piece):
                    rest.append((doc_id, start, ids[start : start + max_piece], len(ids)))
                waiting += len(ids) - full
                if waiting >= group_windows * capacity:
                    sequence = _place(rest, capacity, sequence, rows)
                    size += waiting
                    rest, waiting = [], 0
                if size >= 1 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
        _place(rest, capacity, sequence, rows)
        if rows:
            yield _batch(rows)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)


def _place(pieces: list[tuple], capacity: int, sequence: int, rows: list[tuple]) -> int:
    """Add the balanced ``pieces`` to ``rows``; returns the next free sequence id."""
    if not pieces:
        return sequence
    window, windows = fit([len(p[2]) for p in pieces], capacity)
    filled = [0] * windows
    for (doc_id, start, ids, total), w in zip(pieces, window.tolist(), strict=True):
        rows.append((doc_id, start, ids, total, sequence + w, filled[w]))
        filled[w] += len(ids)
    return sequence + windows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids, total, sequence, offset = zip(*rows, strict=True)
    integer = lambda values: pa.array(values, pa.int64())
    return pa.record_batch(
        [integer(doc_id), integer(start), integer([len(x) for x in ids]), pa.array([x.tobytes() for x in ids], pa.binary()), integer(total), integer(sequence), integer(offset)],
        names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
    )


def fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """``(window of each piece, number of windows)`` with no window over
    ``capacity``; no piece may exceed it."""
    windows = -(-sum(sizes) // capacity)
    while True:
        window = balance(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window, windows
        windows += 1


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """Deal pieces to windows of near-equal sums by multiway differencing."""
    n = len(sizes)
    sums = np.zeros((2 * n - 1, windows), np.int64)
    sums[:n, 0] = sizes
    heap = [(-size if windows > 1 else 0, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merged = []
    for node in range(n, 2 * n - 1):
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(-both, kind="stable")
        sums[node] = both[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(sums[node][-1] - sums[node][0]), node))
    # Back from the last partition to the pieces: which window each part became.
    place = np.zeros((2 * n - 1, windows), np.int64)
    place[-1] = np.arange(windows)
    for node in range(2 * n - 2, n - 1, -1):
        a, b, order = merged[node - n]
        place[a][order] = place[node]
        place[b][windows - 1 - order] = place[node]
    return place[:n, 0]


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece,
    with the CRC-32 of its token ids in place of the ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents", ("doc_id", "text")))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
