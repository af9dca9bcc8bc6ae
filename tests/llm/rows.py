"""Small documents built for the tests, and plain-Python word helpers."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(seed: int = 1, n: int = 60) -> list[tuple[int, str | None]]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    passage = [word() for _ in range(30)]
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        text = [word() for _ in range(rng.randint(20, 120))]
        if i % 5 == 0:
            text[10:10] = passage
        if i % 7 == 3:
            text = (rows[i - 3][1] or "").split()
            for _ in range(i % 3):
                if text:
                    text[rng.randrange(len(text))] = word()
        rows.append((i * 3 + 1, rng.choice([" ", "  ", "\n", "\t "]).join(text)))
    odd = [None, "", "   ", "one", "one", "a b c", "A b C", "a b c d e", "é " * 40, "x" * 5000, "no\u00a0break " * 20]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)]
