from __future__ import annotations

import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from deskflow.llm import decontamination as d
from deskflow.llm.words import WordHashes
from deskflow.sources.tables import read_table
from rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(texts, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = {}
    for key, text in texts.items():
        own, inside, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if hit := windows.get(tuple(own[i:i + n])):
                    inside.update(range(i, i + n))
                    found |= hit
        out[key] = (len(own), len(inside), sorted(found))
    return out


def found(spark, docs, benchmark):
    rows = d.find_contamination(docs.selectExpr("doc_id AS key", "text"), benchmark).collect()
    assert len(rows) == docs.count()
    return {r.key: (r.n_words, r.n_hit, list(r["items"])) for r in rows}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=30), st.data())
def test_equal_windows_share_a_fingerprint(item, data):
    window = min(len(item), d.WINDOW)
    at = data.draw(st.integers(0, len(item) - window))
    text = [b"x"] * data.draw(st.integers(0, 9)) + item[at:at + window] + [b"y"] * data.draw(st.integers(0, 9))
    hashes = WordHashes()
    assert np.isin(d.fingerprints(hashes.of(text), window), d.fingerprints(hashes.of(item), window)).any()


def test_small_rows(spark):
    long = " ".join(f"q{i}" for i in range(30))
    items = [(1, long), (2, "Short item, three"), (3, None), (4, "?!"), (2, "other text of the same id"), (9, long), (None, "a b")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [*ODD_TEXTS, long, long.upper() + " tail", " ".join(f"q{i}" for i in range(12)), "x short-item three y",
             " ".join(f"q{i}" for i in range(5, 18)) + " and " + long, "Other text of the same id"]
    docs = documents(spark, texts, extra="1 AS words")
    assert found(spark, docs, benchmark) == by_hand(dict(enumerate(texts)), [i for i in items if i[0] is not None])
    assert found(spark, docs, benchmark.where("false")) == {i: (len(words(t)), 0, []) for i, t in enumerate(texts)}
    assert found(spark, docs.where("false"), benchmark) == {}
    kept = d.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert len(texts) - kept.count() == 5


def test_rows_go_by_their_text_not_by_their_id(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(1, passage), (1, "clean text"), (None, passage), (None, "clean too"), (2, None), (2, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = d.without_contaminated(docs, spark.createDataFrame([(7, passage), (None, "clean text")], "item_id bigint, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("text IS NULL OR text LIKE 'clean%'").collect()))


def test_tables_match_a_plain_search(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    expected = by_hand({r.doc_id: r.text for r in docs.collect()}, [(r.item_id, r.text) for r in benchmark.collect()])
    assert sum(n > 0 for _, n, _ in expected.values()) > 5
    assert found(spark, docs, benchmark) == expected
