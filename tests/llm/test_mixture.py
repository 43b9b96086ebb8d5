from __future__ import annotations

import os
from collections import defaultdict

import pytest

from deskflow.llm import mixture as m
from deskflow.sources.tables import read_table
from rows import ODD_TEXTS, documents


def test_excess_is_shared_again_by_weight():
    assert m.share_out(100, [50, 50], [1, 3]) == [25, 75]
    assert m.share_out(1010, [10, 1000], [1, 1]) == [30, 980]
    assert m.share_out(0, [0, 0], [1, 2]) == [0, 0]
    assert m.share_out(0, [], []) == []


def test_sources_come_near_their_targets(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    rows = m.plan_mix(m._sized(docs)).collect()
    by_source = defaultdict(list)
    for r in rows:
        assert r.taken <= 3 * r["size"]
        by_source[r.source].append(r)
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(sum(sizes.values()))
    for source, rs in by_source.items():
        assert rs[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= max(r["size"] for r in rs)


def test_schedule_decides_when_a_source_is_used(spark):
    texts = ["one two three four"] * 400
    docs = documents(spark, texts, ["early", "late"] * 200)
    order = m.training_order(docs, lambda rank: m.Schedule(2, 0) if rank == 0 else m.Schedule(0, 2)).collect()
    first = [r.source for r in order[:100]]
    assert first.count("early") > 70 and [r.source for r in order[-100:]].count("late") > 70
    assert len(order) == 400


def test_odd_rows_and_reruns(spark):
    docs = documents(spark, ODD_TEXTS * 2, ["b", None, "a"] * 12, extra="1 AS size").selectExpr("*", "2 AS copies")
    once, again = m.training_order(docs), m.training_order(docs)
    assert once.columns == docs.columns
    assert [r.doc_id for r in once.collect()] == [r.doc_id for r in again.collect()]
    assert m.training_order(docs.where("false")).count() == 0
    sizes = {r.key: r.taken for r in m.plan_mix(m._sized(docs)).collect()}
    assert sizes[0] == 0 and len(sizes) == 36


def test_taken_words_are_those_read_in_training_order(spark):
    texts = [" ".join(["word"] * (1 + i % 7)) for i in range(90)] + [None, "", "same text", "same text"]
    docs = documents(spark, texts, ["a", None, "b", "b", "b"] * 18 + ["a", "b", "b", "b"])
    before, taken, first = 0, defaultdict(int), {}
    for r in m.training_order(docs).collect():
        first.setdefault(r.doc_id, before)
        taken[r.doc_id] += len(r.text.split())
        before += len(r.text.split())
    found = m.taken_from(docs).collect()
    assert {r.doc_id: (r.taken, r.words_before) for r in found} == {i: (taken[i], first.get(i)) for i in range(len(texts))}
    assert len(found) == len(texts) and len(m.taken_from(docs.union(docs)).collect()) == 2 * len(texts)
    assert m.taken_from(docs.where("false")).count() == 0


def test_only_documents_that_are_taken_are_carried_along(spark):
    texts = [" ".join(["word"] * (1 + i % 5)) for i in range(600)] + [None, "", " "]
    sources = [*["a", "b", None] * 200, "empty", "empty", "a"]
    docs = documents(spark, texts, sources)
    docs = docs.union(docs.where("doc_id % 7 = 0")).union(docs.where("doc_id = 3").selectExpr(*[
        "CAST(NULL AS bigint) AS doc_id" if c == "doc_id" else c for c in docs.columns]))
    rows = m.plan_mix(m._sized(docs, m.whole_row())).collect()
    assert len(rows) == docs.count() and {r.copies for r in rows} >= {0, 1, 2}
    for r in rows:
        assert (r.row is None) == (r.copies == 0)
        assert r.row is None or (r.row.doc_id, r.row.source, len(r.row.text.split())) == (r.key, r.source, r["size"])
    # The first documents of a source in line are those that are taken once more.
    for source in {r.source for r in rows}:
        line = sorted((r.before, -r.copies) for r in rows if r.source == source and r["size"])
        assert line == sorted(line, key=lambda x: x[1])
