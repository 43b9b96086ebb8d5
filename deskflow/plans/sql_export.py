"""Run a caller's SQL statement over the service-desk tables and export it.

Every table found in the folder is registered as a temporary view under its
table name, the statement runs through Spark SQL (named ``:parameters``
bind values safely instead of formatting them into the text), and the result
is written as CSV with a header.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from deskflow.sources.files import read_csv, write_csv
from deskflow.sources.paths import path_exists
from deskflow.sources.tables import SCHEMAS, read_table, table_path


def register_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Register the tables present in ``tables_dir`` as temporary views."""
    registered = []
    for name in names or SCHEMAS:
        if path_exists(spark, table_path(tables_dir, name)):
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def run_sql(spark: SparkSession, tables_dir: str, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
    register_tables(spark, tables_dir)
    return spark.sql(statement, args=args or None)


def export_sql(spark: SparkSession, tables_dir: str, statement: str, out_path: str,
               args: dict[str, Any] | None = None) -> DataFrame:
    """Write the statement's result to ``out_path`` as CSV and return it read
    back with the result's own schema."""
    result = run_sql(spark, tables_dir, statement, args)
    write_csv(result, out_path)
    return read_csv(spark, out_path, result.schema)
