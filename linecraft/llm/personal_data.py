"""Personal data in texts, found by several weak labelers that learn from each other.

Patterns propose spans: e-mail addresses, IP addresses, card numbers and phone
numbers. Five labelers vote on each of them, or abstain: one checks the format
(value ranges, check digits), one looks the span's domain ending, issuer, country
code or network up in a gazetteer, one looks for words that announce such data, one
for words that announce other numbers, and one at the characters around the span.
Expectation-maximisation estimates from all votes how far each labeler can be
trusted, without any labelled text. The resulting chances train a classifier that
sees nothing but the span itself.

Spans of the strict patterns that pass their check always count. Looser spellings,
such as a phone number without its country code, count where the classifier
accepts them.

All work on texts is done by built-in Spark functions. What comes to Spark's driver
is one count for each combination of votes and span features, a few thousand at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Strict patterns. Possessive repeats and the look-behinds change no match; they keep
# long runs of letters or digits from being scanned again from each character.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser spellings of the same data.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
ANNOUNCES = r"(?i)\b(?:e-?mail|mail|contact|write to|phone|tel|telephone|call|fax|mobile|card|visa|account|ip|host|server|address)\b\W{0,4}$"
ANNOUNCES_OTHER = r"(?i)(?:\b(?:version|isbn|issn|order|invoice|build|figure|chapter|section|page|release|no)\b\W{0,4}|[#$€£=/])$"
IP_RANGE = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# Gazetteer: how spans of each kind begin or end when they belong to something known.
DOMAIN_ENDINGS = (
    "com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "pro", "app", "dev", "io", "eu", "ar", "at", "au", "be", "br",
    "ca", "ch", "cl", "cn", "co", "cz", "de", "dk", "es", "fi", "fr", "gr", "hk", "hu", "id", "ie", "il", "in", "it", "jp", "kr", "mx",
    "my", "nl", "no", "nz", "pe", "ph", "pl", "pt", "ro", "ru", "se", "sg", "sk", "th", "tr", "tw", "ua", "uk", "us", "vn", "za",
)
CARD_ISSUERS = ("2[2-7]", "3[0-9]", "4", "5[0-8]", "6[0-9]")
# Calling codes of one and two digits, and the first two digits of longer ones.
CALLING_CODES = ("1", "2[0-79]", "3[0-9]", "4[0-9]", "5[0-9]", "6[0-9]", "7", "8[0-24-8]", "9[0-689]")
NETWORKS = ("[1-9]", "[1-9][0-9]", "1[0-9][0-9]", "2[01][0-9]", "22[0-3]")
GAZETTEER = {
    "email": rf"(?i)[^a-z](?:{'|'.join(DOMAIN_ENDINGS)})\]?$",
    "ip": rf"^0*(?:{'|'.join(NETWORKS)})\.",
    "card": rf"^(?:{'|'.join(CARD_ISSUERS)})",
    "phone": rf"^\+(?:{'|'.join(CALLING_CODES)})",
}
# Without a country code, a number starts with an area code of the North American plan.
AREA_CODES = r"^\(?[2-9][0-8][0-9]"
VOTES = 5
# Characters of text that are cut off together when spans are replaced.
BLOCK = 1024
SPAN = "struct<start:int,rank:int,end:int,strict:boolean,valid:boolean,digits:int,marks:int,votes:array<int>>"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """An array whose element i merges ``start`` and the first i of ``values``.

    An array that grows is copied at each step, so it grows within blocks of about
    the square root of its length, each of which starts from the blocks before it."""

    def grow(block: Column, first: Column) -> Column:
        return F.aggregate(block, F.array(first), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

    def in_blocks(v: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(v) + 1)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / length).cast("int")), lambda b: F.slice(v, b * length + 1, length))
        firsts = lambda cut: grow(F.transform(cut, lambda b: F.aggregate(b, start, merge)), start)
        # There is one more first value than blocks: the total.
        inside = lambda b, first: F.when(b.isNull(), F.array(first)).otherwise(F.slice(grow(b, first), 1, F.size(b)))
        return _once(blocks, lambda cut: F.flatten(F.zip_with(cut, firsts(cut), inside)))

    return _once(values, in_blocks)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]++", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""

    def total(turned: Column) -> Column:
        value = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda n, i: n + value(i) % 10 + F.floor(value(i) / 10).cast("int"))

    return _once(F.reverse(digits), total) % 10 == 0


def _valid(kind: str, text: Column, digits: Column) -> Column:
    n = F.length(digits)
    if kind == "ip":
        return text.rlike(IP_RANGE)
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(digits)).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(kind: str, pattern: str, strict: bool) -> Column:
    """All matches of ``pattern`` in column ``text``, with their votes. Positions come
    from the lengths of the matches and of the text between them."""
    known = GAZETTEER[kind] if strict or kind != "phone" else AREA_CODES

    def span(text: Column, before: Column, after: Column, end: Column, digits: Column, valid: Column) -> Column:
        glued = before.rlike(r"[\p{L}\p{N}_]$") | after.rlike(r"^[\p{L}\p{N}_]")
        votes = F.array(
            F.when(valid, 1).otherwise(-1) if strict else F.lit(0),
            F.when(text.rlike(known), 1).otherwise(-1),
            F.when(before.rlike(ANNOUNCES), 1).otherwise(0),
            F.when(before.rlike(ANNOUNCES_OTHER), -1).otherwise(0),
            F.when(glued, -1).otherwise(1),
        )
        marks = F.length(F.regexp_replace(text, r"[\p{L}\p{N}]++", ""))
        shape = (F.least(F.floor(F.length(digits) / 3), F.lit(7)), F.least(marks, F.lit(7)))
        return F.struct(end - F.length(text), F.lit(KINDS.index(kind)), end, F.lit(strict), valid, *shape, votes).cast(SPAN)

    def spans(found: Column, between: Column, ends: Column) -> Column:
        def one(text: Column, i: Column) -> Column:
            near = (F.right(F.get(between, i), F.lit(32)), F.left(F.get(between, i + 1), F.lit(1)), F.get(ends, i + 1))
            return _once(
                _digits(text),
                lambda digits: _once(_valid(kind, text, digits), lambda valid: _once(near[0], lambda before: span(text, before, *near[1:], digits, valid))),
            )

        return F.transform(found, one)

    def placed(found: Column, between: Column) -> Column:
        lengths = F.transform(found, lambda text, i: F.length(F.get(between, i)) + F.length(text))
        return _once(_running(lengths, F.lit(0), lambda a, b: a + b), lambda ends: spans(found, between, ends))

    matches = _once(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, _once(F.split("text", pattern, -1), lambda between: placed(found, between))),
    )
    sign = {"email": F.contains("text", F.lit("@" if strict else "at")), "phone": F.contains("text", F.lit("+")) if strict else F.col("text").rlike("[0-9]{4}")}
    return F.coalesce(F.when(sign.get(kind, F.col("text").rlike("[0-9]")), matches), F.array().cast(f"array<{SPAN}>"))


def propose_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``proposed``: all matches of all patterns in ``text``, and
    their votes."""
    columns = {f"strict_{k}": _matches(k, p, True) for k, p in STRICT.items()}
    columns |= {f"loose_{k}": _matches(k, p, False) for k, p in LOOSE.items()}
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("row", *(c.alias(n) for n, c in columns.items()))
    return found.select("row.*", F.concat(*columns).alias("proposed"))


@dataclass
class SpanClassifier:
    """Chance that a span is personal data, from its kind, digits and other marks."""

    weights: dict[str, float]
    trust: list[dict[int, tuple[float, float]]]

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.weights.get("bias", 0.0))
        for name in ("rank", "digits", "marks"):
            for value in range(8):
                weight = self.weights.get(f"{name}{value}", 0.0)
                if weight:
                    total = total + F.when(span[name] == value, weight).otherwise(0.0)
        return total >= 0


def learn_spans(proposed: DataFrame, rounds: int = 30) -> SpanClassifier:
    """Weigh the labelers by all votes in column ``proposed`` and train the classifier."""
    spans = proposed.select(F.explode("proposed").alias("s")).select("s.rank", "s.digits", "s.marks", "s.votes")
    counts = spans.groupBy("rank", "digits", "marks", "votes").count().collect()
    chances, trust = weigh_votes([(tuple(r["votes"]), r["count"]) for r in counts], rounds)
    return SpanClassifier(_logistic(counts, chances), trust)


def weigh_votes(
    votes: list[tuple[tuple[int, ...], int]], rounds: int
) -> tuple[list[float], list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over ``(votes, how often)``: the chance that each is
    true, and per labeler how likely each vote is for false and for true spans."""
    chances = [1 / (1 + math.exp(-sum(v))) for v, _ in votes]
    trust: list[dict[int, tuple[float, float]]] = []
    for _ in range(rounds if votes else 0):
        true = sum(p * n for p, (_, n) in zip(chances, votes, strict=True))
        false = sum(n for _, n in votes) - true
        trust = []
        for k in range(len(votes[0][0])):
            seen = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            # A labeler is taken to be right rather than wrong before any evidence.
            seen[-1][0] += 2
            seen[1][1] += 2
            for p, (vote, n) in zip(chances, votes, strict=True):
                seen[vote[k]][0] += (1 - p) * n
                seen[vote[k]][1] += p * n
            trust.append({v: (a / (false + 5), b / (true + 5)) for v, (a, b) in seen.items()})
        prior = math.log((true + 1) / (false + 1))
        chances = [
            1 / (1 + math.exp(-max(-30.0, min(30.0, prior + sum(math.log(t[x][1] / t[x][0]) for t, x in zip(trust, v, strict=True))))))
            for v, _ in votes
        ]
    return chances, trust


def _logistic(counts: list[Row], chances: list[float], rounds: int = 300) -> dict[str, float]:
    """Logistic regression from a span's features to its chance, by gradient steps."""
    weights: dict[str, float] = {}
    total = sum(r["count"] for r in counts)
    for _ in range(rounds):
        step: dict[str, float] = {}
        for row, chance in zip(counts, chances, strict=True):
            names = ("bias", *(f"{n}{row[n]}" for n in ("rank", "digits", "marks")))
            guess = 1 / (1 + math.exp(-sum(weights.get(n, 0.0) for n in names)))
            for n in names:
                step[n] = step.get(n, 0.0) + (chance - guess) * row["count"] / total
        weights = {n: 0.999 * weights.get(n, 0.0) + 2 * s for n, s in step.items()}
    return weights


def choose_spans(proposed: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace ``proposed`` by ``base``, the strict spans that passed their check, and
    ``spans``, those and the accepted loose ones that overlap none of them. Both are
    ordered by start, then by kind."""
    sure = lambda s: s["strict"] & s["valid"]
    likely = F.array_sort(F.filter("proposed", lambda s: s["valid"] & (s["strict"] | classifier.accepts(s))))
    last = F.lit(2**31 - 1)

    def clear(spans: Column) -> Column:
        """All but the loose spans that overlap a strict one before or after them."""
        ends = _running(F.transform(spans, lambda s: F.when(sure(s), s["end"]).otherwise(0)), F.lit(0), lambda a, b: F.greatest(a, b))
        starts = F.reverse(F.transform(spans, lambda s: F.when(sure(s), s["start"]).otherwise(last)))
        free = lambda before, after: F.filter(spans, lambda s, i: sure(s) | ((F.get(before, i) <= s["start"]) & (F.get(after, i + 1) >= s["end"])))
        return _once(ends, lambda before: _once(F.reverse(_running(starts, last, lambda a, b: F.least(a, b))), lambda after: free(before, after)))

    chosen = proposed.withColumn("spans", _once(likely, lambda s: F.when(F.forall(s, sure), s).otherwise(clear(s))))
    return chosen.withColumn("base", F.filter("spans", sure)).drop("proposed")


def _kind(span: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _kind(s), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in
    ``<EMAIL>``. Spans that overlap are replaced as one, by the first one's kind. Null
    texts stay null, and other columns as they are, whatever their names."""
    proposed = write_intermediate(propose_spans(docs.select(F.struct("*").alias("document"), "text")), "spans")
    chosen = choose_spans(proposed, learn_spans(proposed))

    def replaced(blocks: Column, ends: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start % BLOCK + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            done = F.get(ends, i)
            return F.when(span["start"] >= done, F.concat(between(done, span["start"]), F.lit("<"), F.upper(_kind(span)), F.lit(">"))).otherwise("")

        rest = between(F.element_at(ends, -1), F.length("text"))
        return F.concat(F.array_join(F.transform("spans", piece), ""), rest)

    # Reading a text from its start for every span would take too long in long texts.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = _running(F.transform("spans", lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    masked = F.when(F.size("spans") > 0, _once(blocks, lambda b: _once(ends, lambda e: replaced(b, e)))).otherwise(F.col("text"))
    own = F.col("document")
    return chosen.select(*(masked.alias(c) if c == "text" else own[c].alias(c) for c in docs.columns))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, base, spans)`` for each row: see :func:`choose_spans`. Starts and ends
    count code points. A null text counts as empty; other columns are ignored."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    proposed = write_intermediate(propose_spans(texts).drop("text"), "spans")
    return choose_spans(proposed, learn_spans(proposed))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: the number of strict spans of each kind, their
    SHA-256, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, tables_dir, "documents", ("doc_id", "text")))
    count = lambda k: F.size(F.filter("base", lambda s: s["rank"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
