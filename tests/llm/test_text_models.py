"""Language, toxicity, personal data and benchmark passages."""

from __future__ import annotations

import re

import numpy as np
from tests.conftest import data_dir
from linecraft.llm.language import document_languages, drop_unidentified, identify_language, learn_languages
from linecraft.llm.personal_data import find_personal_data, mask_personal_data, weigh_votes
from linecraft.llm.toxicity import ExampleIndex, InvertedLists, document_toxicity
from linecraft.sources.tables import read_table

TEXTS = "doc_id long, text string"


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r[0]: r[1] for r in read_table(spark, folder, "documents", ("doc_id", "lang")).collect()}
    held = [r for r in document_languages(spark, folder).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_texts_without_letters_have_no_language(spark):
    examples = [(i, t, lang) for i, (t, lang) in enumerate([("the with", "en"), ("der und", "de"), ("les une", "fr"), ("x", None)] * 3)]
    model = learn_languages(spark.createDataFrame(examples, "doc_id long, text string, lang string"))
    texts = [(1, None), (2, ""), (3, "12 %%"), (4, "the with the"), (5, "une les " * 50_000)]
    found = {r[0]: r[1] for r in identify_language(spark.createDataFrame(texts, TEXTS), model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}
    untrained = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert [r[1] for r in identify_language(spark.createDataFrame(texts, TEXTS), untrained).collect()] == ["und"] * 5


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    truth = {r[0]: r[1] for r in read_table(spark, folder, "labels", ("doc_id", "toxic")).collect()}
    found = document_toxicity(spark, folder).collect()
    held = [(r["predicted"], truth[r["doc_id"]]) for r in found if r["held_out"] and r["doc_id"] in truth]
    assert sum(p == t for p, t in held) >= 0.95 * len(held)
    assert sum(p for p, t in held if t) >= 0.85 * sum(t for _, t in held)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(2)
    dense = np.where(rng.random((700, 900)) < 0.02, rng.integers(1, 4, (700, 900)), 0).astype(float)
    dense[100:140] = dense[3]  # ties
    dense[5] = 0
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = ExampleIndex(np.arange(900), np.ones(900), np.arange(700), np.zeros(700), InvertedLists.of(vectors), 15)
    for i in range(0, 700, 7):
        cosines = (dense @ dense[i]).round(9)
        cosines[i] = 0
        expected = np.lexsort((np.arange(700), -cosines))[:15]
        found, score = index.nearest(*vectors[i], skip=i)
        assert found.tolist() == expected[cosines[expected] > 0].tolist()
        assert np.allclose(score, cosines[found])


# Invented addresses and numbers; the card number is a public test number.
PRIVATE = [
    (1, "é mail a@b.com_x@y.com or 300.1.1.1, 10.0.0.255"),
    (2, "pay 4111 1111 1111 1111 not 4111111111111112; call +1 (415) 555-0100."),
    (3, None),
    (4, ""),
    (5, "x" * 50_000 + "1" * 50_000),
]


def test_personal_data(spark):
    df = spark.createDataFrame(PRIVATE, TEXTS)
    kinds = ("email", "ip", "card", "phone")
    found = {r["doc_id"]: [(kinds[s["rank"]], s["start"], s["end"]) for s in r["base"]] for r in find_personal_data(df).collect()}
    assert found[1] == [("email", 7, 14), ("email", 14, 22), ("ip", 37, 47)]
    assert found[2] == [("card", 4, 23), ("phone", 51, 68)]
    assert found[3] == found[4] == found[5] == []
    masked = {r[0]: r[1] for r in mask_personal_data(df).collect()}
    assert masked[2] == "pay <CARD> not 4111111111111112; call <PHONE>."
    assert (masked[3], masked[4], masked[5]) == (None, "", PRIVATE[4][1])


def test_votes_of_a_random_labeler_count_little():
    """The first three labelers agree; the last one votes at random."""
    votes = [((1, 1, 1, 1), 50), ((1, 1, 1, -1), 50), ((-1, -1, -1, 1), 50), ((-1, -1, -1, -1), 50)]
    chances, trust = weigh_votes(votes, 30)
    assert [c > 0.9 for c in chances] == [True, True, False, False]
    assert abs(trust[3][1][0] - trust[3][1][1]) < 0.1 < trust[0][1][1] - trust[0][1][0]


def test_missing_languages_are_filled_in(spark):
    rows = [(1, "the with", "en"), (2, "der und", "de"), (3, "der und der", None), (4, "12", None), (5, "the with", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 3"))
    assert {(r["doc_id"], r["lang"]) for r in drop_unidentified(docs, model).collect()} == {(1, "en"), (2, "de"), (3, "de"), (5, "de")}
