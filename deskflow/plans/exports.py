"""Clean-up and reshaping of exported ticket-log sheets.

These jobs merge weekly exports, keep one team or department, add weekday
and hour columns for the hourly charts, remove exact repeats, rewrite client
names and departments with regular expressions, and summarise the history
of loaded weeks. Patterns use Java regular-expression syntax (``$1`` for a
back-reference).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.sources.exports import typed


def team_ticket_log(exports: DataFrame, team: str, department_pattern: str) -> DataFrame:
    """A team's merged log: rows of the team whose initial department contains
    the pattern (case-sensitive), with weekday, nearest hour and date."""
    rows = exports.filter((F.col("team") == F.lit(team)) & F.col("initial_department").rlike(department_pattern))
    log = typed(rows)
    return log.select(
        "export_file", "row_no", "report_date", "ticket_id", "client", "owner",
        F.col("created_ts").alias("created_at"), "respond_min", "resolve_min",
        C.weekday_name("created_ts").alias("day"), C.nearest_hour("created_ts").alias("hour"), "date",
    )


def hourly_log(exports: DataFrame, department_prefix_pattern: str,
               department_col: str = "initial_department", time_col: str = "created_at") -> DataFrame:
    """Rows whose department matches the pattern from its start, with the
    time text cut before its last ``:`` and the weekday and truncated hour."""
    rows = exports.filter(F.col(department_col).rlike(f"^(?:{department_prefix_pattern})"))
    ts = C.parse_export_time(time_col)
    return rows.select(
        "export_file", "row_no", "ticket_id", F.col(department_col).alias("initial_department"),
        C.text_before_last_colon(time_col).alias("created_text"),
        C.weekday_name(ts).alias("day"), C.truncated_hour(ts).alias("hour"),
    )


def dedupe_rows(df: DataFrame, keep: Sequence[str], copies_col: str = "copies") -> DataFrame:
    """One row per distinct combination of all columns, with its number of copies.

    Nulls compare equal. Grouping by every column is a hash aggregate with a
    partial pre-aggregation, so a file loaded many times collapses before
    the shuffle.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias(copies_col))
    return grouped.select(*keep, copies_col)


def split_created_date_time(exports: DataFrame) -> DataFrame:
    """Creation time as a ``MM-dd-yyyy`` date text and a ``HH:mm:ss`` time text."""
    ts = C.parse_export_time("created_at")
    return exports.select("export_file", "row_no", "ticket_id",
                          C.us_date_text(ts).alias("created_date"), C.time_of_day_text(ts).alias("created_time"))


def match_substitute(df: DataFrame, column: str, pattern: str, replacement: str | None = None,
                     out_col: str | None = None) -> DataFrame:
    """Keep rows whose ``column`` matches ``pattern`` from its first character;
    with a replacement, rewrite every match (``$n`` back-references) into
    ``out_col`` (default: in place)."""
    kept = df.filter(F.col(column).rlike(f"^(?:{pattern})"))
    if replacement is None:
        return kept
    return kept.withColumn(out_col or column, F.regexp_replace(F.col(column), pattern, replacement))


def replace_where(df: DataFrame, column: str, pattern: str, value: str) -> DataFrame:
    """Overwrite cells matching ``pattern`` from their first character with
    ``value``; every row is kept and other cells (and nulls) are unchanged."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.rlike(f"^(?:{pattern})"), F.lit(value)).otherwise(c))


def replace_below(df: DataFrame, column: str, threshold: float, value) -> DataFrame:
    """Values under ``threshold`` get ``value`` (a literal or any ``Column``)."""
    c = F.col(column)
    v = value if isinstance(value, F.Column) else F.lit(value)
    return df.withColumn(column, F.when(c < F.lit(threshold), v).otherwise(c))


def distinct_report_dates(exports: DataFrame, team: str | None = None) -> DataFrame:
    """The ``(team, report_date)`` pairs present, optionally for one team."""
    rows = exports if team is None else exports.filter(F.col("team") == F.lit(team))
    return rows.select("team", "report_date").distinct()


def automation_trend(exports: DataFrame, client: str) -> DataFrame:
    """Per report date: one client's rows with automation present and missing."""
    rows = exports.filter(F.col("client") == F.lit(client))
    return rows.groupBy("report_date").agg(
        F.count_if(F.col("automation") == F.lit("Yes")).cast("bigint").alias("present"),
        F.count_if(F.col("automation") == F.lit("No")).cast("bigint").alias("missing"))


def sla_trend(exports: DataFrame, excluded_client: str) -> DataFrame:
    """Per report date: rows of every other client that met or missed the SLA."""
    rows = exports.filter(F.col("client") != F.lit(excluded_client))
    return rows.groupBy("report_date").agg(
        F.count_if(F.col("miss_sla") == F.lit("No")).cast("bigint").alias("met"),
        F.count_if(F.col("miss_sla") == F.lit("Yes")).cast("bigint").alias("missed"))


def filled_columns(df: DataFrame) -> list[str]:
    """Columns holding at least one value (one aggregate pass over the data)."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts[c] > 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds no value at all.

    One global aggregate computes a non-null count per column (a single row
    comes back to the driver); the result is a plain projection.
    """
    return df.select(*filled_columns(df))


def union_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column position under the last frame's header. Columns
    beyond it are kept as ``column_<position>``."""
    header = list(frames[-1].columns)
    header += [f"column_{i + 1}" for i in range(len(header), max(len(frame.columns) for frame in frames))]
    return union_by_name([frame.toDF(*header[:len(frame.columns)]) for frame in frames]).select(*header)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by header; absent columns are missing, duplicates kept."""
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked


def select_by_header(df: DataFrame, pattern: str, exact: bool = False) -> str:
    """Name of the first column whose header matches ``pattern`` from its
    start (a Python regular expression over the header names, resolved before
    the query runs), or equals it when ``exact``; an error if none does."""
    for name in df.columns:
        if (name == pattern) if exact else re.match(pattern, name):
            return name
    raise ValueError(f"no column header matches {pattern!r}")


def exclude_clients(df: DataFrame, patterns: Sequence[str], column: str = "client") -> DataFrame:
    """Drop rows whose client matches any of the patterns (anywhere,
    case-sensitive); rows without a client are kept."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.rlike("|".join(f"(?:{p})" for p in patterns)))


def filter_like(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose value matches any SQL ``LIKE`` pattern, ignoring case (``%``
    and ``_`` wildcards); ``'%'`` keeps every non-null value."""
    c = F.col(column)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.ilike(p)
    return df.filter(cond)


def match_replace(df: DataFrame, column: str, pattern: str, value: str) -> DataFrame:
    """Keep rows whose cell matches ``pattern`` from its first character and
    overwrite the whole cell with ``value``."""
    return df.filter(F.col(column).rlike(f"^(?:{pattern})")).withColumn(column, F.lit(value))


def order_by_calendar(df: DataFrame, column: str, weekdays: bool = False) -> DataFrame:
    """Rows in calendar order: by date, or by weekday name from Sunday."""
    if weekdays:
        return df.orderBy(F.array_position(F.array(*[F.lit(d) for d in C.WEEKDAYS]), F.col(column)))
    return df.orderBy(F.col(column))


def project_columns(df: DataFrame, mapping: dict[str, str], prepend: dict | None = None) -> DataFrame:
    """Pick and rename columns (``{source: target}``), with derived or
    constant columns (``{name: Column or value}``) placed first."""
    first = [(v if isinstance(v, F.Column) else F.lit(v)).alias(k) for k, v in (prepend or {}).items()]
    return df.select(*first, *[F.col(src).alias(dst) for src, dst in mapping.items()])
