"""From raw documents to token files: the stages of the training-data pipeline.

Every stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a table that is written before the next stage
reads it. All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import decontamination, mixture, near_duplicates, quality_rules, token_files
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return mixture.training_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix in training order, and their index.

    The mix is read from sorted Parquet files, so a row's place in training is
    the number of its part, of the file within the part, and its row there.
    """
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).cast("bigint")
    place = F.shiftleft(number("^part-([0-9]+)"), 43) + F.shiftleft(number("-c([0-9]+)"), 33) + F.col("_metadata.row_index")
    return token_files.index_of_written(docs.select("doc_id", "text", place.alias("place")), order="place")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last result."""
    folder = fresh_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
