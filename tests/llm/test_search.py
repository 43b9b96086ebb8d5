"""The search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from deskflow.llm import search as S
from deskflow.llm.decontamination import words_in
from deskflow.llm.words import WordHashes
from rows import ODD_TEXTS, documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(docs, items, best):
    terms = lambda text: [t.translate(LOWER) for t in TERM.findall(text or "")]
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    holding = Counter(t for _, c in counted for t in c)
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:best])]
    return sorted(rows)


def _texts(rng, count, most):
    words = [f"w{i}" for i in range(300)] + ["Ärger", "İx", "x-y", "COMMON"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randint(1, most))) for _ in range(count)]


@pytest.mark.parametrize("cells,at_once", [(S.CELLS, S.ITEMS_AT_ONCE), (3000, 7)])
def test_finds_what_scoring_every_pair_finds(spark, monkeypatch, cells, at_once):
    monkeypatch.setattr(S, "CELLS", cells)
    monkeypatch.setattr(S, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(7)
    texts = _texts(rng, 500, 60) + ODD_TEXTS
    texts += texts[:40]                                      # ties between copies
    items = list(enumerate(_texts(rng, 40, 12))) + [(90, None), (91, "!"), (92, "unseen"), (93, "w1 " * 50)]
    docs = documents(spark, texts, extra="'x' AS score")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted(tuple(r) for r in S.best_documents(docs, asked, best=5).collect())
    assert got == by_hand(list(enumerate(texts)), items, 5)


def test_empty_tables_and_repeated_rows(spark):
    docs = documents(spark, ["one two", "two three", None])
    items = spark.createDataFrame([("a", "one"), ("b", "zzz"), (None, "two")], "item_id string, text string")
    assert S.best_documents(docs.limit(0), items).count() == 0
    assert S.best_documents(docs, items.limit(0)).count() == 0
    twice = S.best_documents(docs.union(docs).union(documents(spark, ["five six seven"])), items.union(items)).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in twice] == [("a", 1, 0), ("a", 2, 0)]


def test_bounds_drop_documents_without_losing_any(spark):
    """Most documents that cannot reach an item's weakest result are never scored."""
    rng = random.Random(8)
    texts = [" ".join(f"{topic}{rng.randint(0, 40)}" for _ in range(20)) for topic in "abcdefgh" for _ in range(200)]
    items = [(i, " ".join(f"{topic}{n}" for n in range(i, i + 5))) for i, topic in enumerate("aceg")]
    scored = []
    score = S.Finder._score
    finder_rows = S.item_terms(spark.createDataFrame(items, "item_id bigint, text string")).toPandas().assign(weight=100)
    block = S.build_items(finder_rows)
    finder = S.Finder(block, 5)
    finder._score = lambda node, columns: (scored.append(len(columns) * len(node.items)), score(finder, node, columns))
    hashes = WordHashes()
    impacts = np.zeros((len(block.terms), len(texts)))
    for i, text in enumerate(texts):
        own = np.unique(hashes.of(words_in(text))).view(np.int64)
        impacts[np.isin(block.terms, own), i] = 10
    finder.add(np.arange(len(texts)), impacts)
    assert sum(scored) <= len(texts) * len(items) * 0.6


def test_searching_needs_little_memory_beside_the_impacts():
    """Documents hold few of the items' terms, so nothing else is as large as the table of both."""
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"item_id": np.repeat(np.arange(200), 20), "term": rng.integers(0, 4000, 4000)}).drop_duplicates()
    block = S.build_items(rows.assign(weight=rng.integers(1, 5000, len(rows))))
    impacts = np.zeros((len(block.terms), 1000))
    held = rng.integers(0, len(block.terms), (30, 1000))
    impacts[held, np.arange(1000)] = rng.integers(1, 10**6, (30, 1000))
    finder = S.Finder(block, 5)
    tracemalloc.start()
    finder.add(np.arange(1000) % 990, impacts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < impacts.nbytes / 2
    found = {(r.item_id, r.doc_id, r.score) for r in finder.found().itertuples()}
    for item, terms in enumerate(block.of_item):
        scores = block.weights[terms] @ impacts[terms]
        best = sorted((-score, doc % 990) for doc, score in enumerate(scores) if score)[:5]
        assert {(doc, -score) for score, doc in best} == {(doc, score) for i, doc, score in found if i == block.ids[item]}
