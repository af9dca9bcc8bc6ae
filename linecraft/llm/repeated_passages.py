"""Removal of word passages that also stand in an earlier document.

A passage of ``window`` words repeats when a document with a smaller id holds
the same words. The search uses fixed blocks as anchors:

1. Every document is cut into non-overlapping blocks of ``(window + 1) // 2``
   words. Any repeated window covers one whole block of the other document, so
   blocks are all that needs to be indexed.
2. Every run of that many words, at any position, probes the blocks. Hits tell
   where repeats can lie.
3. Around the hits, whole windows are compared, and the smallest document that
   holds each one is found. Neighbouring repeated windows join to maximal
   repeats, and the words under them are removed.

Documents are dealt into chunks of bounded size. A chunk sends each distinct
hash once, however often it occurs there, so a passage shared by a third of
all documents costs one entry a chunk; no pairs of documents are ever formed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.words import (
    Words,
    hash_words,
    ids_or_last,
    in_chunks,
    pack,
    run_starts,
    unpack,
)
from linecraft.sources.tables import read_table

LOW = np.uint64(0xFFFFFFFF)
SHIFT = np.uint64(32)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``, one row per input row.

    Words are separated by ASCII white space and compared byte by byte. A word
    is removed if a window of ``window`` words that covers it also starts in a
    document with a smaller id. ``kept_text`` joins the other words by single
    spaces. Null and empty texts have no words; rows with the same id do not
    count as repeats of each other; a null id counts as the largest. Other
    columns are ignored.
    """
    chunked = in_chunks(docs, id_col, text_col, chunk_bytes)
    texts, buckets, block = chunked.df, chunked.buckets, (window + 1) // 2

    def block_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word run's bucket and 32 bits of its hash, and if it is whole."""
        value, whole = words.windows(block)
        return ((value >> SHIFT) % np.uint64(buckets)) << SHIFT | value & LOW, whole

    def send_blocks(table: pa.Table) -> pa.Table:
        words = hash_words(table["text"])
        key, whole = block_keys(words)
        anchor = (words.positions() % block == 0)[whole]
        text, key = words.text[whole], key[whole]
        order = np.argsort(key, kind="stable")
        key, text, anchor = key[order], text[order], anchor[order]
        at = run_starts(key)
        if not len(at):
            return _rows([], [], [])
        other = np.zeros(len(key), bool)
        other[1:] = (text[1:] != text[:-1]) & (key[1:] == key[:-1])
        flags = np.maximum.reduceat(anchor, at) * 2 + np.maximum.reduceat(other, at)
        return _by_bucket(table["chunk"][0].as_py(), key[at], flags.astype(np.uint64))

    def shared_blocks(table: pa.Table) -> pa.Table:
        """Back to each chunk: its hashes that are anchored somewhere and stand
        in two documents at least."""
        parts = [unpack(x.as_py()) for x in table["packed"]]
        value = np.concatenate(parts)
        sender = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        order = np.argsort(value >> np.uint64(2), kind="stable")
        value, sender = value[order], sender[order]
        key = value >> np.uint64(2)
        at = run_starts(key)
        anchored = np.maximum.reduceat(value & np.uint64(2), at) > 0
        texts_with_it = np.add.reduceat(1 + (value & np.uint64(1)).astype(np.int64), at)
        good = np.repeat(anchored & (texts_with_it > 1), np.diff(at, append=len(key)))
        bucket = table["bucket"][0].as_py()
        to, packed = [], []
        for i, part in _split(sender[good], key[good]):
            to.append(table["chunk"][i].as_py())
            packed.append(pack(part))
        return _rows([bucket] * len(to), to, packed)

    def candidate_windows(words: Words, shared: pa.Table) -> np.ndarray:
        """Starts of the windows that cover a shared block."""
        known = [
            np.uint64(b.as_py()) << SHIFT | unpack(p.as_py())
            for b, p in zip(shared["bucket"], shared["packed"], strict=True)
        ]
        if not known:
            return np.zeros(0, np.int64)
        key, whole = block_keys(words)
        hit = _member(key, np.sort(np.concatenate(known))) & whole
        seen = np.concatenate(([0], np.cumsum(hit), np.full(window - block + 1, hit.sum())))
        reach = window - block + 1
        near = seen[reach : reach + len(hit)] > seen[: len(hit)]
        return np.flatnonzero(near & words.windows(window)[1])

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        schema = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("packed", pa.binary()), ("first", pa.binary()), ("more", pa.binary())])
        if not table.num_rows or not shared.num_rows:
            return schema.empty_table()
        words = hash_words(table["text"])
        start = candidate_windows(words, shared)
        value = words.windows(window)[0][start]
        ids = ids_or_last(table["id"])[words.text[start]]
        bucket = (value >> SHIFT) % np.uint64(buckets)
        order = np.lexsort((ids, value, bucket))
        value, ids, bucket = value[order], ids[order], bucket[order]
        at = run_starts(value)
        if not len(at):
            return schema.empty_table()
        more = ids[np.append(at[1:], len(value)) - 1] > ids[at]
        rows = []
        for b, part in _split(bucket[at], np.arange(len(at))):
            rows.append((int(b), pack(value[at[part]]), pack(ids[at[part]]), more[part].tobytes()))
        chunk = table["chunk"][0].as_py()
        return pa.table([[r[0] for r in rows], [chunk] * len(rows), *([r[k] for r in rows] for k in (1, 2, 3))], schema=schema)

    def first_documents(table: pa.Table) -> pa.Table:
        """Back to each chunk: the windows that an earlier document has, too."""
        parts = [unpack(x.as_py()) for x in table["packed"]]
        value, sender = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        ids = np.concatenate([unpack(x.as_py()).view(np.int64) for x in table["first"]])
        more = np.concatenate([np.frombuffer(x.as_py(), bool) for x in table["more"]])
        order = np.lexsort((ids, value))
        value, ids, more, sender = value[order], ids[order], more[order], sender[order]
        at = run_starts(value)
        smallest = np.repeat(ids[at], np.diff(at, append=len(value)))
        good = more | (ids > smallest)
        to, packed, first = [], [], []
        for i, part in _split(sender[good], np.flatnonzero(good)):
            to.append(table["chunk"][i].as_py())
            packed.append(pack(value[part]))
            first.append(pack(smallest[part]))
        return pa.table([to, packed, first], schema=pa.schema([("chunk", pa.int64()), ("packed", pa.binary()), ("first", pa.binary())]))

    def keep_words(table: pa.Table, found: pa.Table) -> pa.Table:
        words = hash_words(table["text"])
        cover = np.zeros(len(words.hash) + 1, np.int64)
        if found.num_rows and len(words.hash):
            value = np.concatenate([unpack(x.as_py()) for x in found["packed"]])
            first = np.concatenate([unpack(x.as_py()).view(np.int64) for x in found["first"]])
            order = np.argsort(value)
            value, first = value[order], first[order]
            key, whole = words.windows(window)
            at = np.minimum(np.searchsorted(value, key), len(value) - 1)
            ids = ids_or_last(table["id"])[words.text]
            start = np.flatnonzero(whole & (value[at] == key) & (first[at] < ids))
            cover[start] += 1
            np.subtract.at(cover, start + window, 1)
        keep = np.cumsum(cover[:-1]) == 0
        ends = np.cumsum(words.count)
        kept = []
        for text, end, n in zip(table["text"], ends, words.count, strict=True):
            own = (text.as_py() or "").encode().split()
            mask = keep[end - n : end]
            kept.append(b" ".join(own if mask.all() else compress(own, mask.tolist())))
        dropped = np.bincount(words.text[~keep], minlength=table.num_rows)
        return pa.table(
            {"doc_id": table["id"], "n_words": words.count, "n_removed": dropped.astype(np.int64), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        )

    message = "bucket long, chunk long, packed binary"
    blocks = texts.groupBy("chunk").applyInArrow(send_blocks, message)
    shared = blocks.groupBy("bucket").applyInArrow(shared_blocks, message)
    windows = texts.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(send_windows, f"{message}, first binary, more binary")
    found = windows.groupBy("bucket").applyInArrow(first_documents, "chunk long, packed binary, first binary")
    return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(keep_words, "doc_id long, n_words long, n_removed long, kept_text string")


def _rows(bucket: list, chunk: list, packed: list) -> pa.Table:
    return pa.table([bucket, chunk, packed], schema=pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("packed", pa.binary())]))


def _by_bucket(chunk: int, key: np.ndarray, flags: np.ndarray) -> pa.Table:
    """One row per bucket; ``key`` is ascending and has the bucket on top."""
    bucket, packed = [], []
    for b, part in _split(key >> SHIFT, (key & LOW) << np.uint64(2) | flags):
        bucket.append(int(b))
        packed.append(pack(part))
    return _rows(bucket, [chunk] * len(bucket), packed)


def _split(owner: np.ndarray, values: np.ndarray):
    """``(owner, its values in their order)`` for each distinct owner."""
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    at = run_starts(owner)
    for i, part in zip(at, np.split(values, at[1:]), strict=bool(len(at))):
        yield owner[i], part


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the ascending array ``known``."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words after removal of the 13-word passages that an
    earlier document holds: ``(doc_id, n_words, n_removed, kept_sha256)``."""
    docs = read_table(spark, tables_dir, "documents", ("doc_id", "text"))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
