"""Spans of personal data against a plain search. All data here is invented."""

from __future__ import annotations

import random
import re

from linecraft.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PLAIN)
TEXTS = "doc_id long, text string"


def passes(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    found = [(m.start(), k, m.end()) for k, p in enumerate(PLAIN.values()) for m in re.finditer(p, text or "") if passes(KINDS[k], m[0])]
    return sorted(found)


def invented(rng: random.Random) -> str:
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    parts = [
        lambda: f"{rng.choice('abé')}x{digits(2)}@mail{rng.choice(['', '.com', '.co.uk', '..de', '.org.'])}",
        lambda: ".".join(str(rng.randint(0, 300)) for _ in range(rng.randint(3, 6))),
        lambda: rng.choice(["4111 1111 1111 1111", "4111-1111-1111-1112", digits(12), digits(13), digits(25)]),
        lambda: f"+{digits(2)} ({digits(3)}) {digits(3)}-{digits(rng.randint(1, 6))}",
        lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
        lambda: rng.choice(["call", "order", "é😀", "@", "+", "name (at) site.com", "\n"]),
    ]
    return "".join(rng.choice(parts)() + rng.choice([" ", " ", ", ", "", "\t"]) for _ in range(rng.randint(0, 60)))


def test_strict_spans_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng)) for i in range(300)] + [(300, None), (301, "")]
    for row in find_personal_data(spark.createDataFrame(rows, TEXTS)).collect():
        base = [(s["start"], s["rank"], s["end"]) for s in row["base"]]
        assert base == plain_spans(rows[row["doc_id"]][1])
        spans = [(s["start"], s["rank"], s["end"]) for s in row["spans"]]
        assert spans == sorted(spans) and set(base) <= set(spans)
        loose = set(spans) - set(base)
        assert not any(a < end and start < b for a, _, b in loose for start, _, end in base)


def test_text_with_very_many_numbers(spark):
    rng = random.Random(4)
    text = " , ".join(rng.choice(["10.0.0.7", "4111 1111 1111 1111", f"{rng.randint(10, 99999)}", "415-555-0100", "a@b.com"]) for _ in range(60_000))
    df = spark.createDataFrame([(1, text)], TEXTS)
    found = find_personal_data(df).first()
    assert [(s["start"], s["rank"], s["end"]) for s in found["base"]] == plain_spans(text)
    masked, at = [], 0
    for s in found["spans"]:
        if s["start"] >= at:
            masked += [text[at : s["start"]], f"<{KINDS[s['rank']].upper()}>"]
        at = max(at, s["end"])
    assert mask_personal_data(df).first()["text"] == "".join([*masked, text[at:]])
