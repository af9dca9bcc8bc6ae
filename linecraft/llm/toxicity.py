"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors, over the words
that tell toxic examples from others. Each word has a list of the examples that hold
it, cut into blocks, with the largest weight of each block. These bound the
similarity of a whole block, so blocks are read from the most promising on until
no unread block can hold a nearer example. Near examples vote by similarity, and
the votes are calibrated on the examples themselves, each without its own vote.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.language import in_fold
from linecraft.llm.words import hash_words, not_in
from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table

# Words are runs of letters: every ASCII character but A-Z and a-z separates them.
LETTER_RUNS = not_in(bytes(c for c in range(128) if not chr(c).isalpha()))
BLOCK = 64
ROWS = 256


def word_counts(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, count)`` of the distinct words of each text. With ``terms``, an
    ascending array of word hashes, only those count, and ``term`` is their index."""
    words = hash_words(texts, LETTER_RUNS, lower=True)
    text, term = words.text, words.hash
    if terms is not None:
        at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
        own = terms[at] == term if len(terms) else np.zeros(len(term), bool)
        text, term = text[own], at[own].astype(np.uint64)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return text[at], term[at], np.diff(at, append=len(text))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one span after the other."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


@dataclass
class InvertedLists:
    """Per term, the examples that hold it and their weights, cut at blocks of examples.

    ``parts`` numbers each pair of a term and a block that has examples, in ascending
    order; ``maxima`` has the largest weight of each part, and ``starts`` where its
    examples begin in ``examples`` and ``weights``."""

    blocks: int
    parts: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: list[tuple[np.ndarray, np.ndarray]]) -> InvertedLists:
        """The lists of ``(terms, weights)`` per example."""
        blocks = -(-len(vectors) // BLOCK)
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in vectors)]).astype(np.int64)
        weight = np.concatenate([np.zeros(0), *(w for _, w in vectors)])
        order = np.lexsort((example, term))
        example, weight = example[order], weight[order]
        parts, starts = np.unique(term[order] * blocks + example // BLOCK, return_index=True)
        maxima = np.maximum.reduceat(weight, starts) if len(starts) else weight
        return cls(blocks, parts, maxima, np.append(starts, len(example)), example, weight)

    def bounds(self, term: np.ndarray, v: np.ndarray) -> np.ndarray:
        """The highest cosine that an example of each block can have with a vector."""
        first, end = np.searchsorted(self.parts, [term * self.blocks, (term + 1) * self.blocks])
        part = _spans(first, end)
        return np.bincount(self.parts[part] % max(self.blocks, 1), np.repeat(v, end - first) * self.maxima[part], self.blocks)

    def cosines(self, term: np.ndarray, v: np.ndarray, block: int) -> np.ndarray:
        """The exact cosine of each example of a block with a vector."""
        wanted = term * self.blocks + block
        at = np.searchsorted(self.parts, wanted)
        held = np.flatnonzero(np.append(self.parts, -1)[at] == wanted)
        first, end = self.starts[at[held]], self.starts[at[held] + 1]
        near = _spans(first, end)
        return np.bincount(self.examples[near] - block * BLOCK, np.repeat(v[held], end - first) * self.weights[near], BLOCK)


@dataclass
class ExampleIndex:
    """Labelled TF-IDF vectors in inverted lists, and how their votes are read."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lists: InvertedLists
    neighbours: int
    slope: float = 1.0
    offset: float = 0.0
    blank: float = 0.0

    def vector(self, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        v = (1 + np.log(count)) * self.idf[term]
        return v / max(np.linalg.norm(v), 1e-12)

    def nearest(self, term: np.ndarray, v: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Examples most similar to a vector, and their cosines, to nine digits. Examples
        that are equally similar rank by their place in the index."""
        bound = self.lists.bounds(term, v)
        found, score = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(score) == self.neighbours and score[-1] > bound[block] + 1e-9):
                break
            cosines = self.lists.cosines(term, v, block).round(9)
            near = np.flatnonzero(cosines > 0)
            near = near[near + block * BLOCK != skip]
            found, score = np.concatenate((found, near + block * BLOCK)), np.concatenate((score, cosines[near]))
            best = np.lexsort((found, -score))[: self.neighbours]
            found, score = found[best], score[best]
        return found, score

    def vote(self, found: np.ndarray, score: np.ndarray) -> float:
        """Share of toxic examples among the near ones, weighted by similarity."""
        near = score / (1.05 - np.minimum(score, 1))
        return float((near @ self.labels[found]) / near.sum())

    def chance(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * (vote - 0.5) + self.offset))))


def index_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    neighbours: int = 15,
    significance: float = 30.0,
) -> ExampleIndex:
    """Index the documents of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id,
    toxic``) marks.

    About ``max_examples`` labels are used, those with the smallest hashes of their ids.
    Of their words, all stay whose presence depends on the label by a chi-square of
    ``significance`` or more. How rare each of them is gets counted over all of ``docs``.
    Null labels teach nothing. Where an id repeats, each of its rows with each of its
    labels is an example; other columns are ignored.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    few = labels.where(place < (1 << 30) * max_examples // max(labels.count(), 1))
    # The sample's size is bounded by `max_examples`, so it can be broadcast.
    few = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")
    few = write_intermediate(few.select(F.col("doc_id").cast("long"), "text", "toxic"), "examples")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, term, _ = word_counts(batch[1])
            toxic = batch[2].to_numpy(zero_copy_only=False)[text] > 0
            value, at = np.unique(term, return_inverse=True)
            columns = [np.bincount(at, weights=w, minlength=len(value)).astype(np.int64) for w in (toxic, ~toxic)]
            yield pa.record_batch([value.view(np.int64), *columns], names=["term", "toxic", "other"])

    held = few.mapInArrow(presence, "term long, toxic long, other long").groupBy("term")
    held = held.agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    n, toxic = few.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("toxic") > 0).cast("long")), F.lit(0))).first()
    a, b, clean = F.col("a").cast("double"), F.col("b").cast("double"), n - toxic
    both = (a + b) * (n - a - b) * toxic * clean
    chi = F.when(both > 0, n * F.pow(a * (clean - b) - b * (toxic - a), 2) / both).otherwise(0.0)
    telling = held.where((chi >= significance) & (a + b >= 5))
    terms = np.sort(np.array([r[0] for r in telling.select("term").collect()], np.int64).view(np.uint64))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(terms), np.int64), 0
        for whole in batches:
            rows += whole.num_rows
            for at in range(0, whole.num_rows, ROWS):
                seen += np.bincount(word_counts(whole[0].slice(at, ROWS), terms)[1].astype(np.int64), minlength=len(terms))
        yield pa.record_batch([pa.array([rows]), pa.array([seen.tolist()], pa.list_(pa.int64()))], names=["n", "seen"])

    counted = docs.select("text").mapInArrow(spread, "n long, seen array<long>")
    each = counted.select("n", F.posexplode_outer("seen").alias("at", "seen")).groupBy("at")
    rows = {r[0]: (r[1], r[2]) for r in each.agg(F.sum("seen"), F.sum("n")).collect()}
    idf = np.array([np.log((1 + rows[i][1]) / (1 + rows[i][0])) + 0.1 for i in range(len(terms))])

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, term, count = word_counts(batch[1], terms)
            starts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int64))) for x in (term, count)]
            yield pa.record_batch([batch[0], batch[2], *lists], names=["doc_id", "toxic", "terms", "counts"])

    table = few.mapInArrow(known_words, "doc_id long, toxic long, terms array<long>, counts array<long>").toArrow()
    return _build(table.sort_by("doc_id"), terms, idf, neighbours)


def _build(table: pa.Table, terms: np.ndarray, idf: np.ndarray, neighbours: int) -> ExampleIndex:
    """The index of ``(doc_id, toxic, terms, counts)``, its calibration included."""
    labels = (table["toxic"].to_numpy() > 0).astype(float)
    index = ExampleIndex(terms, idf, table["doc_id"].to_numpy(), labels, InvertedLists.of([]), neighbours)
    vectors = []
    for term, count in zip(table["terms"], table["counts"], strict=True):
        term = np.array(term.as_py(), np.int64)
        vectors.append((term, index.vector(term, np.array(count.as_py(), np.int64))))
    filled = [i for i, (t, _) in enumerate(vectors) if len(t)]
    bare = np.array([not len(t) for t, _ in vectors], bool)
    index.blank = float((labels[bare].sum() + labels.mean()) / (bare.sum() + 1)) if len(labels) else 0.0
    # Examples with the same leading word lie together, so few blocks hold much of a word.
    filled.sort(key=lambda i: (vectors[i][0][vectors[i][1].argmax()], -vectors[i][1].max(), index.ids[i]))
    index.ids, index.labels = index.ids[filled], labels[filled]
    index.lists = InvertedLists.of([vectors[i] for i in filled])
    votes, truth = [], []
    for column, i in enumerate(filled):
        found, score = index.nearest(*vectors[i], skip=column)
        if len(found):
            votes.append(index.vote(found, score))
            truth.append(labels[i])
    index.slope, index.offset = _calibrate(np.array(votes), np.array(truth))
    return index


def _calibrate(votes: np.ndarray, truth: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to labels, by Newton's method."""
    x = np.column_stack((votes - 0.5, np.ones(len(votes))))
    w = np.array([4.0, 0.0])
    for _ in range(rounds if len(votes) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.05, 0.05])
        w = np.clip(w - np.linalg.solve(curve, x.T @ (p - truth) + 0.05 * (w - [4.0, 0.0])), -20, 20)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, index: ExampleIndex, evidence: int = 3) -> DataFrame:
    """``(doc_id, score, evidence)`` for each row of ``docs``, from its whole text.

    ``score`` is the chance that the text would be labelled toxic. ``evidence`` has
    up to ``evidence`` of the nearest examples with their similarity and label. A
    text with none of the telling words, null and empty ones included, has no near
    example and scores as such examples are labelled.
    """
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(index))
    near = "array<struct<doc_id:long,similarity:double,toxic:boolean>>"
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: ExampleIndex = pickle.loads(packed.value)
        known: dict[bytes, tuple[float, list]] = {b"": (own.blank, [])}
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                text, term, count = word_counts(batch[1], own.terms)
                term = term.astype(np.int64)
                starts = np.searchsorted(text, np.arange(batch.num_rows + 1))
                results = []
                for s, e in zip(starts[:-1], starts[1:], strict=True):
                    key = term[s:e].tobytes() + count[s:e].tobytes()
                    if key not in known:
                        found, near_by = own.nearest(term[s:e], own.vector(term[s:e], count[s:e]))
                        shown = [
                            {"doc_id": int(own.ids[i]), "similarity": float(c), "toxic": bool(own.labels[i])}
                            for i, c in zip(found[:evidence], near_by, strict=False)
                        ]
                        if len(known) >= 100_000:
                            known = {b"": known[b""]}
                        known[key] = (own.chance(own.vote(found, near_by)) if len(found) else own.blank, shown)
                    results.append(known[key])
                yield pa.record_batch(
                    [batch[0], pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], kind)],
                    names=["doc_id", "score", "evidence"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, score double, evidence {near}")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of the four fifths
    that are not held out: ``(doc_id, held_out, score, predicted, evidence)``."""
    docs = read_table(spark, tables_dir, "documents", ("doc_id", "text"))
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "toxic"))
    held_out = in_fold("doc_id", 5, 0)
    index = index_examples(docs, labels.where(~held_out))
    return score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
