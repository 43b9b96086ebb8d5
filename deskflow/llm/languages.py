"""The languages of texts, also of texts that mix several.

Every language is a distribution over letter groups, learned from labelled
texts. A text is taken for a mixture of such distributions: expectation
maximisation estimates how large a part each language has, and a language
belongs to the text only if it raises the likelihood by more than its penalty.

A missing text, and one without a letter, has no language. Without labelled
texts no text has one. Rows are judged one by one, so repeated rows get the same
result, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.llm.columns import whole_row
from deskflow.sources.tables import read_table

# The model learns from at most this many texts per language, picked by hash.
# Up to a thousand rows a group, Spark picks them before its shuffle.
MOST_TEXTS = 1_000
# Groups of this many bytes, hashed into this many classes (a power of two).
GROUP, CLASS_BITS = 4, 15
SMOOTHING = 0.1
ROUNDS = 10
# Letters overlap in neighbouring groups, so likelihoods count each group's part.
EVIDENCE = 1 / GROUP
# A language must explain at least this share of a text's letter groups.
LEAST_SHARE = 0.05
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
# ASCII marks and digits separate words; other characters are kept.
_WORDS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# Long texts are read in pieces of this many bytes.
_PIECE = 1 << 20


class LanguageModel(NamedTuple):
    names: list[str]
    # Chance of each class of letter groups, one row per language.
    chances: np.ndarray


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the text's letter groups, and how often each occurs."""
    edge = b" " * (GROUP - 1)
    data = edge + b" ".join(text.lower().encode(errors="replace").translate(_WORDS).split()) + edge
    total = np.zeros(1 << CLASS_BITS, np.int64) if len(data) > _PIECE else None
    for start in range(0, max(1, len(data) - GROUP + 1), _PIECE):
        codes = np.frombuffer(data[start:start + _PIECE + GROUP - 1], np.uint8).astype(np.uint32)
        n = max(0, len(codes) - GROUP + 1)
        mixed = np.zeros(n, np.uint32)
        for i in range(GROUP):
            mixed = mixed << np.uint32(8) | codes[i:i + n]
        classes = mixed * np.uint32(0x9E3779B1) >> np.uint32(32 - CLASS_BITS)
        if total is None:
            return np.unique(classes, return_counts=True)
        total += np.bincount(classes, minlength=len(total))
    found = np.flatnonzero(total)
    return found, total[found]


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from texts (``text``) of known language (``lang``).

    The driver gets one number per language and class of letter groups.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= MOST_TEXTS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                groups = [letter_groups(text) for text in texts]
                total = np.bincount(np.concatenate([g for g, _ in groups]), np.concatenate([n for _, n in groups]))
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": name, "group": found, "n": total[found]})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, group int, n double")
    rows = counted.groupBy("lang", "group").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), 1 << CLASS_BITS), SMOOTHING)
    counts[[names.index(x) for x in rows["lang"]], rows["group"].to_numpy(np.int64)] += rows["n"].to_numpy()
    return LanguageModel(names, counts / counts.sum(axis=1, keepdims=True))


def _shares(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Each language's share of a text, and the text's log likelihood."""
    shares = np.full(len(chances), 1 / len(chances))
    size = counts.sum()
    for _ in range(ROUNDS):
        shares = shares * (chances @ (counts / (shares @ chances))) / size
    return shares, float(counts @ np.log(shares @ chances))


def mixture(text: str | None, model: LanguageModel) -> list[tuple[str, float]]:
    """The text's languages with their shares, largest first."""
    if not text or not model.names or not _LETTER.search(text):
        return []
    groups, counts = letter_groups(text)
    chances = model.chances[:, groups]
    alone = np.log(chances) @ counts
    best = int(alone.argmax())
    chosen, shares, likelihood = [best], np.ones(1), alone[best]
    if len(model.names) > 1:
        penalty = np.log(counts.sum() + 1)
        everyone, _ = _shares(chances, counts)
        for other in np.argsort(-everyone, kind="stable"):
            if everyone[other] < LEAST_SHARE:
                break
            if other != best:
                more = [*chosen, int(other)]
                found, reached = _shares(chances[more], counts)
                if EVIDENCE * (reached - likelihood) <= penalty:
                    break
                chosen, shares, likelihood = more, found, reached
    return sorted(((model.names[i], float(s)) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` as ``row``, and ``languages``: names and shares,
    largest first, none for a text without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"lang": name, "share": share} for name, share in mixture(text, shared.value)]
                             for text in batch], dtype=object)

    judged = F.pandas_udf(judge, "array<struct<lang: string, share: double>>")
    return docs.select(whole_row(), judged("text").alias("languages"))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of them.

    ``score`` is the language's share of the text. ``held_out`` marks the
    documents that the model has not seen.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select(
        "row.doc_id", "row.held_out", F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.least(F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0)), F.lit(1.0)).alias("score"),
        F.size("languages").alias("n_languages"))
