"""Repeated passages and near-duplicate groups against brute force."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from linecraft.llm.components import connected_components
from linecraft.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents, words

SCHEMA = "doc_id long, text string, chunk string, id int"


def frame(spark, rows):
    """The rows with two more columns whose names clash with internal ones."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def expected_passages(rows, window=13):
    first: dict[tuple, int] = {}
    for doc_id, text in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = set()
    for doc_id, text in rows:
        w = words(text)
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < doc_id:
                keep[k : k + window] = [False] * window
        out.add((doc_id, len(w), keep.count(False), " ".join(itertools.compress(w, keep))))
    return out


@pytest.mark.parametrize("chunk_bytes", [300, 8 << 20])
def test_repeated_passages(spark, chunk_bytes):
    rows = documents()
    found = remove_repeated_passages(frame(spark, rows), chunk_bytes=chunk_bytes)
    result = {tuple(r) for r in found.collect()}
    assert result == expected_passages(rows)
    assert sum(r[2] for r in result) > 100


def expected_groups(rows, size=5, percent=80):
    sets = {}
    for doc_id, text in rows:
        w = words((text or "").encode().lower().decode())
        grams = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)}
        sets[doc_id] = grams or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def test_repeated_and_null_ids(spark):
    """Rows with one id do not repeat each other; a null id comes last."""
    text = " ".join(f"w{i}" for i in range(20))
    found = remove_repeated_passages(frame(spark, [(5, text), (5, text), (None, text)]))
    assert sorted(((r["doc_id"] or 0), r["n_removed"]) for r in found.collect()) == [(0, 20), (5, 0), (5, 0)]


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}
