"""File and database sources and sinks: Parquet tables, CSV exports, JDBC.

Writers go through Spark's file commit protocol, so a failed task is retried
and a failed job leaves no partial output in the target folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


# A character that never occurs in the data, given as the null token so that
# only truly empty fields read back as null.
NO_NULL_TOKEN = "\u0001"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Save a stage or report as Parquet, optionally partitioned."""
    if partition_by:
        partitioned_writer(df, partition_by).mode(mode).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return path


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """A writer of a partitioned table whose rows are gathered by partition first.

    Without that, every task leaves a file in every partition. Adaptive
    execution divides a partition that is larger than its advisory size and
    writes small ones together, so the number of files follows the size.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by)


def read_saved_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table written by ``write_table``; ``columns`` restores the
    original column order (partition columns are read back last)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header, quoted with ``"``, values written as they are
    (no whitespace trimming, empty strings kept distinct from nulls)."""
    (df.write.mode(mode)
       .option("header", True).option("escape", '"').option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""')
       .csv(path))
    return path


def read_csv(spark: SparkSession, path: str | Sequence[str], schema=None) -> DataFrame:
    """Quoted CSV with a header, as ``write_csv`` writes it; values may span
    lines. An empty field is null and a quoted empty field an empty string
    (no text token is taken for null)."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", NO_NULL_TOKEN))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path if isinstance(path, str) else list(path))


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Load a database table or query result in parallel.

    ``table_or_query`` is a table name or a ``(SELECT ...) q`` subquery. With
    a numeric or date ``partition_column`` and its bounds, the read is split
    into ``num_partitions`` range queries that run on the executors; filters
    and column selections applied afterwards are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table (one connection per task)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
