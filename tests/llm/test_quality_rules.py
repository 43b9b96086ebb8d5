from __future__ import annotations

import os
import re
from collections import Counter

from deskflow.llm import quality_rules as q
from deskflow.sources.tables import read_table
from rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def measured(ledger):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}


def test_measurements_match_a_plain_count(spark):
    got = measured(q.rule_ledger(documents(spark, ODD_TEXTS)))
    assert got == {i: by_hand(text) for i, text in enumerate(ODD_TEXTS)}


def test_measurements_of_the_table_match_a_plain_count(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert measured(q.rule_ledger(docs)) == {i: by_hand(text) for i, text in texts.items()}


def test_policies_judge_stored_bits(spark):
    ledger = q.rule_ledger(documents(spark, ["good " + " ".join(f"w{i}" for i in range(60)), "too short", None]))
    assert [r.kept for r in q.apply_policy(ledger, "v2").orderBy("doc_id").collect()] == [True, False, False]


def test_ablation_counts_what_only_one_rule_rejects(spark):
    many = " ".join(f"w{i}" for i in range(60))
    ledger = q.rule_ledger(documents(spark, [many, "short", "short # # #", many.replace(" ", "# ")]))
    found = {r.rule: (r.fail_it, r.fail_only_it) for r in q.ablation(ledger, "v1").collect()}
    assert found["few_words"] == (2, 1)
    assert found["symbols"] == (2, 1)
    assert found["repeated_lines"] == (0, 0)


def test_keeping_good_documents_keeps_all_columns(spark):
    docs = documents(spark, ODD_TEXTS, extra="1 AS w").selectExpr("*", "2 AS row")
    kept = q.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [15]


def test_empty_table(spark):
    empty = documents(spark, ["x"]).where("false")
    assert q.rule_ledger(empty).count() == 0
    assert q.ablation(q.rule_ledger(empty), "v1").count() == 0
    assert q.keep_good(empty).count() == 0
