"""Languages of small made-up texts and of held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from deskflow.llm import languages as L
from rows import ODD_TEXTS, documents

SYLLABLES = {"aa": "ka lo mi tu ne", "bb": "schr orf üng ent wig", "cc": "да не ст ро ви"}


def _text(rng, lang, words=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(lang, _text(rng, lang)) for lang in SYLLABLES for _ in range(40)] + [(None, "x"), ("aa", None)]
    return L.train(spark.createDataFrame(rows, "lang string, text string"))


def test_single_languages_and_mixtures(model):
    rng = random.Random(2)
    assert model.names == ["aa", "bb", "cc"]
    for lang in SYLLABLES:
        found = L.mixture(_text(rng, lang), model)
        assert [name for name, _ in found] == [lang] and found[0][1] == 1
    mixed = L.mixture(_text(rng, "aa", 150) + " " + _text(rng, "cc", 50), model)
    assert {name for name, _ in mixed} == {"aa", "cc"}
    assert abs(sum(share for _, share in mixed) - 1) < 1e-6


def test_shares_do_not_fall_in_likelihood(model):
    """Every further round of the estimate explains the text at least as well."""
    groups, counts = L.letter_groups(_text(random.Random(3), "aa") + _text(random.Random(4), "bb"))
    chances, shares, before = model.chances[:, groups], np.full(3, 1 / 3), -np.inf
    for _ in range(12):
        now = counts @ np.log(shares @ chances)
        assert now >= before - 1e-9
        weighted = chances * shares[:, None]
        shares, before = weighted @ (counts / weighted.sum(axis=0)) / counts.sum(), now


def test_long_texts_are_counted_whole():
    text = _text(random.Random(5), "bb", 3000)
    whole = L.letter_groups(text)
    piece, L._PIECE = L._PIECE, 1000
    try:
        pieces = L.letter_groups(text)
    finally:
        L._PIECE = piece
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))


def test_odd_texts_and_extra_columns(spark, model):
    docs = documents(spark, ODD_TEXTS, extra="'mine' AS languages")
    rows = L.identify(docs, model).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        letters = any(c.isalpha() for c in row.row.text or "")
        assert bool(row.languages) == letters and row.row.languages == "mine"
    assert L.identify(docs.limit(0), model).count() == 0
    nobody = L.train(docs.limit(0))
    assert all(not r.languages for r in L.identify(docs, nobody).collect())


def test_held_out_documents(spark, sf001):
    judged = L.languages_of_documents(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = judged.join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND n_languages > 0").collect()
    assert len(rows) > 50 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
