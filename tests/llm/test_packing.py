"""Packing: an exact round trip of all token ids, and balanced windows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linecraft.llm.packing import balance, fit, pack_documents
from tests.llm.rows import documents


def test_every_id_once_without_gaps(spark):
    rows = [*documents(n=40), (5000, "a long text " * 3000), (5001, "<|endoftext|>"), (5003, " " * 1_000_000 + "a"), (5002, "one  <|endoftext|> two<|endoftext|><|endoftext")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=256, max_piece=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["tokens"], "<u4").tolist()
        assert len(ids) == p["length"]
        texts[p["doc_id"]].append((p["start"], ids))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text in rows:
        joined = [i for _, ids in sorted(texts[doc_id]) for i in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


@pytest.mark.parametrize("windows", [1, 2, 7])
def test_balance_is_even(windows):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 100, 200).tolist()
    sums = np.bincount(balance(sizes, windows), weights=sizes, minlength=windows)
    assert sums.sum() == sum(sizes)
    assert sums.max() - sums.min() <= 2


def test_windows_are_added_when_pieces_do_not_fit():
    window, windows = fit([6, 6, 6], 10)
    assert windows == 3
    assert sorted(window.tolist()) == [0, 1, 2]
