"""Secrets in texts: keys, tokens and passwords, told from look-alikes.

Every long word without blanks that could be a secret is a candidate. A random
forest, trained on labelled findings, removes the false ones by the candidate's
length, its changes between kinds of characters, the part of it that known
words cover, the path of its text and the words beside it.

A missing or empty text has no candidates. Repeated rows each give their
findings. A table without candidates gives an empty result. A forest trained on
harmless findings only takes nothing for a secret. Other columns are ignored.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.columns import words_of
from deskflow.llm.secret_examples import labelled_findings
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

# The forest learns from at most this many labelled findings, picked by hash.
MOST_LABELLED = 20_000
DICTIONARY_WORDS = 300
TREES, DEPTH = 20, 6
_QUOTES = "\"'`=:,;()[]{}<>"
_CANDIDATE = r"^[A-Za-z0-9+/_.~-]{12,}$"
# The same somewhere in a text, between blanks and quotes, with a digit in it.
_BOUND = "[ \\t\\n\\x0B\\f\\r\"'`=:,;()\\[\\]{}<>]"
_HAS_CANDIDATE = f"(?:^|{_BOUND})(?=[A-Za-z+/_.~-]*+[0-9])[A-Za-z0-9+/_.~-]{{12,}}+(?:$|{_BOUND})"
# Words that often stand beside a secret, and parts of paths that hold samples.
_NAMES = r"(?i)(?:key|token|secret|passw|pwd|credential|bearer|auth)"
_SAMPLE_PATH = r"(?i)(?:test|example|sample|fixture|mock|docs?/)"


class SecretModel(NamedTuple):
    forest: RandomForestClassificationModel
    dictionary: list[str]


def candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """``doc_id``, ``word_no``, ``value``, the words ``before`` and ``after`` it
    and ``path`` for every word that could be a secret."""
    plain = F.translate(F.col("text"), _QUOTES, " " * len(_QUOTES))
    # Most texts have no candidate and needn't be cut into words.
    words = docs.where(F.col("text").rlike(_HAS_CANDIDATE)).select("doc_id", (F.lit("") if path is None else F.coalesce(path, F.lit(""))).alias("path"), words_of(plain).alias("w"))
    found = F.filter(F.transform("w", lambda x, i: F.when((F.length(x) >= 12) & x.rlike(_CANDIDATE) & x.rlike("[0-9]"), i)),
                     lambda i: i.isNotNull())
    at = words.select("doc_id", "path", "w", F.explode(found).alias("word_no"))
    beside = lambda *steps: F.concat_ws(" ", *[F.get("w", F.col("word_no") + step) for step in steps])
    return at.select("doc_id", "path", F.col("word_no").cast("bigint").alias("word_no"), F.get("w", "word_no").alias("value"),
                     beside(-2, -1).alias("before"), beside(1, 2).alias("after"))


def _features(dictionary: list[str]) -> dict[str, Column]:
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    known = "|".join(map(re.escape, dictionary)) or "$."
    return {
        "size": size.cast("double"),
        "to_digit": share("[A-Za-z](?=[0-9])"), "to_letter": share("[0-9](?=[A-Za-z])"),
        "to_upper": share("[a-z](?=[A-Z])"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "marks": share("[^A-Za-z0-9]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size,
        "sample_path": F.col("path").rlike(_SAMPLE_PATH).cast("double"),
        "named": F.col("before").rlike(_NAMES).cast("double"),
        "named_after": F.col("after").rlike(_NAMES).cast("double"),
    }


def _described(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    features = _features(dictionary)
    table = findings.select("*", F.struct(*[c.alias(name) for name, c in features.items()]).alias("f"))
    flat = table.select("*", "f.*")
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(flat).drop("f", *features)


def train(labelled: DataFrame) -> SecretModel:
    """Learn from findings (as ``candidates`` gives them) with ``is_secret``."""
    bounded = labelled.where("is_secret IS NOT NULL").orderBy(F.xxhash64("value", "before", "doc_id")).limit(MOST_LABELLED)
    # The words around findings stand for the language of the texts.
    words = bounded.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), "[^\\p{L}]+")).alias("word"))
    common = words.where("length(word) >= 3").groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    dictionary = sorted((r.word for r in common.collect()), key=lambda w: (-len(w), w))
    rows = _described(bounded, dictionary).select("features", F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    return SecretModel(forest, dictionary)


def judge(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the share of the forest that takes a finding for a secret."""
    judged = model.forest.transform(_described(findings, model.dictionary))
    # A forest that has only seen harmless findings knows no second label.
    score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return judged.select(*findings.columns, score.alias("score"))


def confirmed(findings: DataFrame, model: SecretModel, least: float = 0.5) -> DataFrame:
    """The findings that the forest takes for secrets."""
    return judge(findings, model).where(F.col("score") >= least)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, by place and digest, so that the result doesn't
    give them away."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_work_dir(spark, "secret-findings")
    candidates(docs, F.col("source")).write.parquet(folder)
    found = spark.read.parquet(folder)
    return confirmed(found, train(labelled_findings(spark))).select(
        "doc_id", "word_no", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "score")
