"""Licences of documents, found by digests of whole canonical texts.

Known licence texts and notices are brought to a canonical form: lower case, no
punctuation, no copyright lines, one spelling for words that have several. The
same is done with every document and with each of its lines, and equal digests
join them. So a document is found that is a licence, or that has a notice on a
line of its own, however it is spelled or set; a licence that is merely
mentioned is not.

A missing or empty text has no licence. Rows that repeat a ``doc_id`` give one
row; rows without one are taken together. An empty table gives an empty result,
and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.tables import read_table

# Notices by licence identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
]
# Spellings that count as one, as patterns of whole words and what replaces them.
SPELLINGS = [("licence", "license"), ("licenced", "licensed"), ("v ?([0-9])", "version $1"), ("programme", "program"),
             ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("copyright owner", "copyright holder")]
# Known texts are copied to every task, so there may be no more than this many.
MOST_KNOWN = 100_000


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty if nothing is left of it."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright\b|\(c\)|©).*$", " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS:
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", usual)
    return F.btrim(plain)


def digests(known: DataFrame) -> DataFrame:
    """``license`` and ``digest`` of known texts (``license``, ``text``)."""
    if known.limit(MOST_KNOWN + 1).count() > MOST_KNOWN:
        raise ValueError(f"more than {MOST_KNOWN} known licence texts")
    form = canonical(F.col("text"))
    return known.where(form != "").select("license", F.sha2(form, 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id`` and ``licenses``, the sorted identifiers found in each document."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x) != "")
    pieces = docs.select("doc_id", F.explode(F.array_distinct(F.concat(F.array("text"), lines))).alias("piece"))
    hashed = pieces.select("doc_id", F.sha2(canonical(F.col("piece")), 256).alias("digest"))
    found = hashed.join(F.broadcast(digests(known)), "digest").select("doc_id", "license")
    every = docs.select("doc_id", F.lit(None).cast("string").alias("license"))
    return every.union(found).groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document declares."""
    known = spark.createDataFrame(NOTICES, "license string, text string")
    return find_licenses(read_table(spark, tables_dir, "documents"), known)
