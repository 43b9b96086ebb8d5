from __future__ import annotations

from deskflow.llm import licenses
from rows import ODD_TEXTS, documents


def test_notices_however_they_are_set(spark):
    known = spark.createDataFrame(
        [*licenses.NOTICES, ("Own", "You may copy this programme.\nCopyright 2001 A. Author\nKeep this notice."), ("Nothing", "...")],
        "license string, text string")
    texts = {
        "Some text.\n  released under the M.I.T. licence\nMore.": [],
        "Some text.\n * RELEASED under the MIT Licence *\r\nMore.": ["MIT"],
        "Licensed under the Apache License, v2.0\nReleased under the MIT License.": ["Apache-2.0", "MIT"],
        "(c) 2020 B\nYOU MAY COPY THIS PROGRAM\n\nkeep this notice": ["Own"],
        "This text mentions that it is released under the MIT License. Or not.": [],
    }
    docs = documents(spark, [*texts, *ODD_TEXTS], extra="1 AS license")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, known).collect()}
    assert [found[i] for i in range(len(found))] == [*texts.values(), *[[]] * len(ODD_TEXTS)]
    assert licenses.find_licenses(docs.where("false"), known).count() == 0
