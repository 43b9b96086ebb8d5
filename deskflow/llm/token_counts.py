"""Token totals by source, language and tokenizer version, kept by deltas.

A batch of changes is added to the totals without reading earlier documents:
an inserted document counts plus its tokens, a deleted one minus, and a revised
one both. A batch is its own small table of sums, and takes effect by one
marker file that is created last. A batch that is run again, after a stop or by
a second writer, counts once.

A missing text has no tokens but counts as a document. Missing sources and
languages are groups of their own. Repeated rows count each time. An empty
batch changes nothing. Other columns are ignored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.tokens import encoded_parts
from deskflow.session import fresh_work_dir
from deskflow.sources.paths import create_exclusive, list_names
from deskflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
GROUPS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` (the file's name) and ``tokens`` of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in encoded_parts(batches, tokenizer):
            yield pa.RecordBatch.from_arrays([part["source"], part["lang"], pa.array(map(len, found), pa.int64())],
                                             ["source", "lang", "tokens"])

    counted = docs.select("source", "lang", "text").mapInArrow(count, "source string, lang string, tokens bigint")
    return counted.withColumn("tokenizer", F.lit(os.path.basename(tokenizer)))


def signed(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Changes from counted documents. A revised one is deleted and inserted."""
    parts = [counted.select(*GROUPS, "tokens", F.lit(sign).alias("sign"))
             for counted, sign in ((inserted, 1), (deleted, -1)) if counted is not None]
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def commit(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the totals in ``folder``; false if it was there.

    ``batch`` names the batch, in letters, digits and hyphens.
    """
    spark = changes.sparkSession
    if any(name.split("=")[0] == batch for name in list_names(spark, f"{folder}/commits")):
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*GROUPS).agg(F.sum("sign").cast("bigint").alias("documents"),
                                        F.sum(F.col("sign") * F.col("tokens")).cast("bigint").alias("tokens"))
    sums.coalesce(1).write.parquet(f"{folder}/sums/{attempt}")
    return create_exclusive(spark, f"{folder}/commits/{batch}={attempt}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every group that has any."""
    # Two writers of one batch may both have finished; their sums are the same.
    attempts = dict(name.split("=") for name in sorted(list_names(spark, f"{folder}/commits")))
    if not attempts:
        return spark.createDataFrame([], TOTALS)
    sums = spark.read.schema(TOTALS).parquet(*[f"{folder}/sums/{attempt}" for attempt in attempts.values()])
    added = sums.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return added.where("documents <> 0 OR tokens <> 0")


def token_totals_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all documents as the first batch of new totals."""
    folder = fresh_work_dir(spark, "token-totals")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    commit(signed(inserted=count_tokens(read_table(spark, tables_dir, "documents"), tokenizer)), folder, "first-load")
    return totals(spark, folder)
