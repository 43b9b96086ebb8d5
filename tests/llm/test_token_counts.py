from __future__ import annotations

import os
from collections import Counter

from tokenizers import Tokenizer

from deskflow.llm import token_counts as t
from rows import ODD_TEXTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], t.TOKENIZER)


def expected(texts, sources):
    own, found = Tokenizer.from_file(TOKENIZER), {}
    for text, source in zip(texts, sources):
        documents_, tokens = found.get(source, (0, 0))
        found[source] = documents_ + 1, tokens + len(own.encode(text or "", add_special_tokens=False).ids)
    return found


def test_totals_follow_changes(spark, scratch):
    sources = (["a", None, "b"] * 6)[:len(ODD_TEXTS)]
    docs = documents(spark, ODD_TEXTS, sources, extra="1 AS tokens")
    counted = t.count_tokens(docs, TOKENIZER)
    read = lambda: {r.source: (r.documents, r.tokens) for r in t.totals(spark, scratch).collect()}
    assert read() == {}
    assert t.commit(t.signed(inserted=counted), scratch, "first")
    assert read() == expected(ODD_TEXTS, sources)
    # The same batch again changes nothing, nor does an empty one.
    assert not t.commit(t.signed(inserted=counted), scratch, "first")
    assert t.commit(t.signed(inserted=counted.where("false")), scratch, "none")
    assert read() == expected(ODD_TEXTS, sources)
    # Source b goes, and a document of source a is revised.
    revised = documents(spark, [ODD_TEXTS[3]], ["a"]), documents(spark, ["a much longer word list"], ["a"])
    gone = t.count_tokens(docs.where("source = 'b'"), TOKENIZER).union(t.count_tokens(revised[0], TOKENIZER))
    assert t.commit(t.signed(t.count_tokens(revised[1], TOKENIZER), gone), scratch, "second")
    texts = ["a much longer word list" if i == 3 else x for i, x in enumerate(ODD_TEXTS)]
    assert read() == {s: n for s, n in expected(texts, sources).items() if s != "b"}
    assert Counter(r.lang for r in t.totals(spark, scratch).collect()) == {"en": 2}
