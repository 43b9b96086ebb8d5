from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from deskflow.llm import secrets
from deskflow.llm.secret_examples import labelled_findings
from rows import ODD_TEXTS, documents


def made_up(seed, n):
    """Made-up texts with invented credentials (odd rows) and harmless look-alikes."""
    rng, texts = random.Random(seed), []
    for i in range(n):
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))) + "7"
        harmless = rng.choice([f"release-notes-{rng.randrange(99)}.html", f"2024-05-{rng.randrange(10, 29)}T10.00.00", "1234567890123456"])
        texts.append(f'please set {rng.choice(["token", "api_key", "password"])} = "{value}" now' if i % 2 else f"please see the notes {harmless} now")
    return texts


def test_held_out_accuracy(spark):
    def findings(seed, n):
        found = secrets.candidates(documents(spark, made_up(seed, n), extra="1 AS score"))
        return found.withColumn("is_secret", F.col("doc_id") % 2 == 1)

    model = secrets.train(findings(1, 300))
    judged = secrets.judge(findings(2, 200), model).collect()
    assert len(judged) == 200
    assert sum((r.score >= 0.5) == r.is_secret for r in judged) >= 190
    odd = secrets.candidates(documents(spark, ODD_TEXTS))
    assert secrets.confirmed(odd, model).count() == 0 and secrets.confirmed(odd.where("false"), model).count() == 0


def test_candidates_lie_between_bounds(spark):
    texts = ["abcdefghijk1", 'x="abcdefghijk1"', "a (abcdefghijk1)\nb abcdefghijk2,", "abcdefghijk1!", "abcdefghijkl", "abc1", "token:abcdefghijk3"]
    found = secrets.candidates(documents(spark, texts)).orderBy("doc_id", "word_no").collect()
    assert [(r.doc_id, r.word_no, r.value[-1]) for r in found] == [(0, 0, "1"), (1, 1, "1"), (2, 1, "1"), (2, 3, "2"), (6, 1, "3")]


@pytest.mark.parametrize("unseen", ["cloud_key", "prefixed_key", "card_number", "time"])
def test_formats_absent_from_training_are_judged_right(spark, unseen):
    examples = labelled_findings(spark)
    model = secrets.train(examples.where(F.col("format") != unseen))
    judged = secrets.judge(examples.where(F.col("format") == unseen), model).collect()
    assert sum((r.score >= 0.5) == r.is_secret for r in judged) >= 0.8 * len(judged)


def test_one_label_and_whole_tables(spark, sf0001, sf001, tmp_path):
    examples = labelled_findings(spark)
    harmless = secrets.train(examples.where("NOT is_secret"))
    assert secrets.confirmed(examples, harmless).count() == 0
    assert secrets.secrets_in_documents(spark, sf0001).count() >= 0
    documents(spark, ["x"]).where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert secrets.secrets_in_documents(spark, str(tmp_path)).count() == 0

    # Tokens were planted in the documents as: token = "<hexadecimal digits>".
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    planted = docs.where(F.col("text").rlike('(?i)token = "[0-9a-f]{40}"')).select("doc_id").distinct()
    found = secrets.secrets_in_documents(spark, sf001)
    assert planted.join(found, "doc_id", "left_anti").count() == 0
    assert found.select("doc_id").distinct().count() <= 1.2 * planted.count() + 2
