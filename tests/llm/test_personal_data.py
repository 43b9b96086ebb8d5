"""The addresses and numbers in these texts are made up for the tests."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from deskflow.llm import personal_data as p
from deskflow.sources.tables import read_table
from rows import ODD_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_hand(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and total % 10 == 0
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), list(PATTERNS).index(kind), kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def always(text):
    return [(s.kind, s.start, s.end) for s in p.personal_spans(text) if s.kind in p.ALWAYS]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a.@-_+1250 ()%é", max_size=40))
def test_spans_match_the_plain_patterns(text):
    assert always(text) == by_hand(text)


def test_checksums():
    assert p.luhn("4111111111111111") and not p.luhn("4111111111111112")
    assert p.mod97("GB82 WEST 1234 5698 7654 32") and not p.mod97("GB82 WEST 1234 5698 7654 33")


def test_context_moves_the_score():
    plain, named, other = [p.personal_spans(f"{x} 4111111111111111")[0].score for x in ("so", "card", "order")]
    assert other < plain < named
    assert [s.kind for s in p.personal_spans("IBAN GB82 WEST 1234 5698 7654 32 end")] == ["iban"]
    assert p.personal_spans("order GB82WEST12345698765432") == []


def test_accounts_end_where_their_country_ends_them():
    account = "GB82 WEST 1234 5698 7654 32"
    for text in (f"IBAN {account} BIC WESTGB22", f"IBAN {account} 2024", f"AB12 {account} DE89370400440532013000 EUR"):
        found = [text[s.start:s.end] for s in p.personal_spans(text) if s.kind == "iban"]
        assert found == [account, "DE89370400440532013000"][:1 + ("DE89" in text)]
    assert [s for s in p.personal_spans("GB82WEST12345698765432X") if s.kind == "iban"] == []


def test_long_runs_take_linear_time():
    assert p.personal_spans("7" * 1_000_000 + " a@" + "b" * 1_000_000) == []


def test_tables(spark):
    texts = [*ODD_TEXTS, "é mail me@x.org or +1 (555) 010-9999, 10.0.0.1"]
    got = {r.doc_id: r for r in p.summarise(p.find_personal_data(documents(spark, texts))).collect()}
    assert got[len(texts) - 1].spans == "email:7:15,phone:19:36,ip:38:46"
    assert got[0].spans == "" and got[0].n_email == 0
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    for r in p.find_personal_data(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind in p.ALWAYS] == by_hand(r.text)
    assert p.find_personal_data(docs.where("false")).count() == 0
