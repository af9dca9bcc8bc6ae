"""Language identification: language family first, then languages within it.

Texts become counts of letter triples, hashed into a vector of fixed length. One
linear support vector machine for each pair of families votes on the family, and
one for each pair of its languages votes on the language. Related languages thus
get separators of their own, learned from nothing but those two.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.words import text_bytes
from linecraft.sources.tables import read_table

# ISO 639-1 codes by family. A language in no family makes a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "indic": "bn gu hi mr ne pa sd si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms su",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
DIMENSIONS = 4096
UNKNOWN = "und"
# Letters in lower case; every other ASCII character separates words.
LETTERS = np.full(256, 32, np.uint32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def triple_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: damped counts of its letter triples, of length 1."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        c = LETTERS[data[start:end]]
        c = np.concatenate(([32], c, [32])).astype(np.uint32)
        if len(c) < 3:
            continue
        triple = (c[:-2] * np.uint32(65599) + c[1:-1]) * np.uint32(65599) + c[2:]
        wanted = triple[c[1:-1] != 32]
        out[i] = np.bincount((wanted * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    np.sqrt(out, out=out)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.maximum(norm, 1e-9)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, rounds: int = 200) -> np.ndarray:
    """Weights, the bias last, that minimise the squared hinge loss with an L2 norm.
    ``y`` is 1 or -1; both classes weigh the same. Accelerated gradient steps."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * np.float32(penalty)
    share = share.astype(np.float32)
    step = 1 / (1e-2 + 4 * penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - step * (1e-2 * ahead - 2 * x.T @ (share * short * y))
        ahead = after + np.float32(t / (t + 3)) * (after - w)
        w = after
    return w


@dataclass
class LanguageModel:
    """Pairwise separators between families and within each family."""

    languages: list[str]
    families: dict[str, list[str]] = field(default_factory=dict)
    separators: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row: the chance of its family times that of
        the language within the family."""
        family, score = self._vote(list(self.families), x)
        language = np.empty(len(x), object)
        for name, members in self.families.items():
            own = np.flatnonzero(family == name)
            language[own], inner = self._vote(members, x[own])
            score[own] *= inner
        return language, score

    def _vote(self, names: list[str], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The name that wins most pairs, ties going to the larger margins."""
        votes = np.zeros((len(x), len(names)))
        chance = np.ones((len(x), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w = self.separators[a, b]
            likely = 1 / (1 + np.exp(-np.clip(3 * (x @ w[:-1] + w[-1]), -30, 30)))
            votes[:, i] += (likely >= 0.5) + 1e-3 * likely
            votes[:, j] += (likely < 0.5) + 1e-3 * (1 - likely)
            chance[:, i] = np.minimum(chance[:, i], likely)
            chance[:, j] = np.minimum(chance[:, j], 1 - likely)
        best = votes.argmax(axis=1)
        return np.array(names, object)[best], chance[np.arange(len(x)), best]


def learn_languages(examples: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``examples`` (``doc_id, text, lang``).

    About ``per_language`` rows of each language are used, those with the smallest
    hashes of their ids, and those whole; more would change the separators little. Rows
    without a language or without a letter teach nothing.
    """
    counts = examples.where("lang IS NOT NULL").groupBy("lang").count().collect()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for lang, n in counts:
        chosen = chosen | ((F.col("lang") == lang) & (place < (1 << 30) * per_language // n))
    few = examples.where(chosen).where(F.col("text").rlike(r"\p{L}"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = triple_counts(batch[1]).astype(np.float16)
            yield pa.record_batch([batch[0], pa.array([r.tobytes() for r in x], pa.binary())], names=["lang", "x"])

    rows = few.select("lang", "text").mapInArrow(count, "lang string, x binary").toArrow()
    lang = np.array(rows["lang"].to_pylist(), object)
    x = np.array([np.frombuffer(r.as_py(), np.float16) for r in rows["x"]], np.float32)
    model = LanguageModel(sorted(set(lang)))
    for name in model.languages:
        model.families.setdefault(FAMILY.get(name, name), []).append(name)
    family = np.array([FAMILY.get(name, name) for name in lang], object)
    for names, label in [(list(model.families), family), *((m, lang) for m in model.families.values())]:
        for a, b in combinations(names, 2):
            own = (label == a) | (label == b)
            model.separators[a, b] = linear_svm(x[own], np.where(label[own] == a, 1.0, -1.0))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row, from its whole text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter,
    or where nothing was learned. Other columns are ignored.
    """
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: LanguageModel = pickle.loads(packed.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                known = np.array([bool(own.languages) and has_letter(t.as_py()) for t in batch[1]])
                language, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
                if known.any():
                    language[known], score[known] = own.predict(triple_counts(batch[1].filter(pa.array(known))))
                yield pa.record_batch(
                    [batch[0], pa.array(language, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
                )

    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return wanted.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in some language: :func:`identify_language`
    gives them another answer than ``und``. That answer fills ``lang`` where it is null;
    all other values stay as they are."""
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: LanguageModel = pickle.loads(packed.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = batch.column("text")
                known = np.array([bool(own.languages) and has_letter(t.as_py()) for t in texts], bool)
                if known.any():
                    language, _ = own.predict(triple_counts(texts.filter(pa.array(known))))
                    predicted = np.full(len(known), None, object)
                    predicted[known] = language
                    known[known] = language != UNKNOWN
                    lang = batch.column("lang")
                    filled = pc.coalesce(lang, pa.array(predicted, lang.type))
                    batch = batch.set_column(batch.schema.get_field_index("lang"), "lang", filled)
                yield batch.filter(pa.array(known))

    return docs.mapInArrow(keep, docs.schema)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` parts, dealt by CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not
    held out: ``(doc_id, held_out, lang_pred, score)``."""
    docs = read_table(spark, tables_dir, "documents", ("doc_id", "text", "lang"))
    held_out = in_fold("doc_id", 4, 2)
    model = learn_languages(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
