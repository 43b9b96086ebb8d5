from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

from deskflow.llm import near_duplicates as nd
from deskflow.llm.words import WordHashes
from deskflow.sources.tables import read_table
from rows import ODD_TEXTS, documents


def roots_of(links, nodes):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_samples_agree_as_often_as_texts_are_similar():
    rng, hashes = np.random.default_rng(1), WordHashes()
    for size, shared in ((4000, 3600), (300, 240), (12, 11)):
        agree, exact = [], []
        for _ in range(60):
            pool, weight = rng.integers(0, 2**63, 2 * size).astype(np.uint64), rng.choice([0.5, 1, 2.1], 2 * size)
            sides = [np.arange(size), np.arange(size - shared, 2 * size - shared)]
            sides = [i[np.argsort(pool[i])] for i in sides]
            agree.append(np.mean(nd.sample(pool[sides[0]], weight[sides[0]]) == nd.sample(pool[sides[1]], weight[sides[1]])))
            exact.append(nd.weighted_jaccard(*[(pool[i], weight[i]) for i in sides]))
        assert abs(np.mean(agree) - np.mean(exact)) < 0.05
    assert nd.shingles(" \n", hashes)[0].size == 0


def brute_force(texts):
    """Groups by comparing all texts that share a shingle; every shingle counts fully."""
    hashes, having = WordHashes(), defaultdict(list)
    weighed = []
    for i, text in enumerate(texts):
        found, repeats = nd.shingles(text, hashes)
        weighed.append((found, nd.weigh(found, repeats, np.ones(1 << nd.CLASS_BITS))))
        for s in found.tolist():
            having[s].append(i)
    pairs = {(a, b) for rows in having.values() for a in rows for b in rows if a < b}
    links = [(a, b) for a, b in pairs if nd.weighted_jaccard(weighed[a], weighed[b]) >= nd.SIMILAR]
    return roots_of(links, range(len(texts)))


def grouped(docs, folder):
    rows = docs.selectExpr("doc_id AS row_no", "text")
    return {r.row_no: r.group_no for r in nd.group_rows(rows, folder).collect()}


def test_groups_match_brute_force(spark, scratch):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([6, 60, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    assert grouped(documents(spark, texts), f"{scratch}/a") == brute_force(texts)


def test_one_bucket_for_all_texts(spark, scratch, monkeypatch):
    # Pairs of copies that meet only in a bucket full of other texts.
    monkeypatch.setattr(nd, "band_keys", lambda samples: np.zeros(1, np.int64))
    monkeypatch.setattr(nd, "BLOCK", 7)
    rng = random.Random(5)
    texts = []
    for _ in range(30):
        base = [f"w{rng.randrange(5000)}" for _ in range(60)]
        texts += [" ".join([*base, f"end{i}"]) for i in range(rng.choice([1, 2, 3]))]
    rng.shuffle(texts)
    assert grouped(documents(spark, texts), f"{scratch}/a") == brute_force(texts)


def test_large_groups_need_no_more_similarity(spark, scratch):
    # A third of the rows share 84 of 100 shingles with each other.
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base = words(88)
    texts = [" ".join([*base, *words(8)]) for _ in range(1000)] + [" ".join(words(30)) for _ in range(2000)]
    found = grouped(documents(spark, texts), f"{scratch}/a")
    assert found == {i: 0 if i < 1000 else i for i in range(3000)}


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS * 2, extra="1 AS row_no").selectExpr("*", "2 AS group_no")
    kept = nd.one_of_each(docs.repartition(3))
    assert kept.columns == docs.columns
    # Missing and empty texts are copies of each other.
    assert kept.count() == len(ODD_TEXTS) - 1
    assert nd.one_of_each(docs.where("false")).count() == 0


def test_every_document_has_a_class(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.doc_id: r.class_id for r in nd.groups_of_documents(spark, folder).collect()}
    docs = read_table(spark, folder, "documents").orderBy("doc_id").collect()
    expected = brute_force([r.text for r in docs])
    together = {r.doc_id: docs[expected[i]].doc_id for i, r in enumerate(docs) if (r.text or "").split()}
    assert {i: found[i] for i in together} == together


def test_sketches_spare_unlike_pairs_and_lose_none(spark):
    # Many texts that share 60 of 100 words with each other, and one that has a near copy.
    rng, hashes = random.Random(3), WordHashes()
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base = words(60)
    texts = [" ".join([*base, *words(40)]) for _ in range(60)]
    texts += [texts[0] + " end", "one two", "one two", "one"]
    rows = []
    for i, text in enumerate(texts):
        found, repeats = nd.shingles(text, hashes)
        weight = nd.weigh(found, repeats, np.ones(1 << nd.CLASS_BITS))
        rows.append((i, float(weight.sum()), len(found), nd.sketch(found, weight).tolist()))
    table = spark.createDataFrame(rows, "text_no bigint, mass double, kinds bigint, sketch array<bigint>")
    bands = table.selectExpr("text_no", "1L AS band")
    found = nd._apart(bands, table, spark.createDataFrame([], "text_no bigint, root bigint")).collect()
    assert {(r.a, r.b) for r in found} == {(0, 60), (61, 62)}
