"""Small made-up document tables for the tests of this folder."""

from __future__ import annotations

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, sources=None, extra=""):
    """A documents table of the given texts, numbered from 0."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(zip(texts, sources))]
    table = spark.createDataFrame(rows, DOCUMENTS)
    return table.selectExpr("*", extra) if extra else table


# Texts that trip careless code: missing, empty, blank, one word, odd spaces,
# repeats, accents, a long word and many lines.
ODD_TEXTS = [
    None, "", " \t\r\n", "word", "a b", "a b c", "a b c a b c", " lead and trail \n", "x y z\x1cq", "one\n\none\nTWO\none",
    "é è ü " * 40, "z" * 5000, "same line\n" * 60, "w1 w2 w3 w4 " * 300, "#tag $5 50% a|b <i>x</i> &amp; *",
    " ".join(f"word{i}" for i in range(400)), "STOP! " * 80, "😀 smile 😀 smile 😀 smile",
]
