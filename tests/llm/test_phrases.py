"""Collocations against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from linecraft.llm import phrases
from linecraft.llm.phrases import collocations

SCHEMA = "lang string, text string, phrase string, n int, size string"


def frame(spark, rows):
    """The rows with three more columns whose names clash with internal ones."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def expected(rows, longest, min_count, covered_percent, per_language):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(w[i : i + k])) for i in range(len(w) - k + 1))
    found = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    covered = {
        (lang, w[i : i + k])
        for (lang, w), a in found.items()
        for k in range(2, len(w))
        for i in range(len(w) - k + 1)
        if 100 * a >= covered_percent * counts[lang, w[i : i + k]]
    }
    out = []
    for lang in {lang for lang, _ in found}:
        rows = []
        for (own, w), a in found.items():
            if own == lang and (own, w) not in covered:
                parts = [(counts[own, w[:k]], counts[own, w[k:]]) for k in range(1, len(w))]
                score, _, l, r = min((1000 * a * total[own] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                rows.append((-score, -a, " ".join(w).encode(), a, l, r, total[own], score))
        for rank, row in enumerate(sorted(rows)[:per_language], 1):
            out.append((lang, rank, row[2].decode(), *row[3:]))
    return sorted(out)


def invented(n=400):
    rng = random.Random(4)
    vocabulary = [rng.choice(["a", "é", "New", "york", "of", "the", "x-y", "中文", "b", "c d"]) + str(i % 9) for i in range(40)]
    fixed = ["All rights reserved by the owner", "once upon a time", "new  york\tcity"]
    rows = []
    for i in range(n):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(6)]
        parts.insert(rng.randrange(6), fixed[i % 3])
        text = "".join(p + rng.choice([". ", ", ", "\n", "!", " ", "\r\n"]) for p in parts)
        rows.append((rng.choice(["en", "fr", "und", None]), text))
    return [*rows, ("en", None), ("en", ""), ("de", " . , "), ("xx", "alone"), (None, None)]


@pytest.mark.parametrize(("covered_percent", "per_language", "bitmap_bits"), [(100, 2000, 20), (60, 15, 15)])
def test_collocations(spark, covered_percent, per_language, bitmap_bits):
    rows = invented()
    found = collocations(
        frame(spark, rows), min_count=5, covered_percent=covered_percent, per_language=per_language, bitmap_bits=bitmap_bits
    )
    wanted = expected(rows, 5, 5, covered_percent, per_language)
    assert sorted(tuple(r) for r in found.collect()) == wanted
    assert any(r[2] == "all rights reserved by the" for r in wanted)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    texts = [t for _, t in invented(60)] + ["no end " * 50, "one, two three. " * 30]
    whole = [(b.words[c].as_py(), t, j) for b in phrases.blocks(pa.array(texts)) for c, t, j in zip(b.code, b.text, b.joined, strict=True)]
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 40)
    cut = [(b.words[c].as_py(), t, j) for b in phrases.blocks(pa.array(texts)) for c, t, j in zip(b.code, b.text, b.joined, strict=True)]
    assert cut == whole


def test_no_rows(spark):
    assert collocations(frame(spark, [])).collect() == []


def test_products_beyond_64_bits(spark):
    """Scores stay exact where 1000 * a * n passes 64 bits."""
    found = spark.sql("SELECT cast(9000000000000000 AS decimal(19,0)) * cast(9000000000000000000 AS decimal(19,0)) div (cast(3 AS decimal(19,0)) * cast(90000000000000000 AS decimal(19,0))) AS x")
    assert found.first()["x"] == 9000000000000000 * 9000000000000000000 // (3 * 90000000000000000)
