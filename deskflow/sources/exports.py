"""Exported ticket-log sheets: typing, validation and the weekly team log.

Exports carry every value as text (``Yes``/``No`` flags, ``Null`` numbers,
two timestamp layouts). The functions here read that text into typed
columns once, so reports work on booleans, doubles and timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C

FLAG_COLUMNS = ("automation", "is_correlated", "is_master", "miss_sla", "is_partner")
NUMBER_COLUMNS = ("respond_min", "resolve_min")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def for_team_week(exports: DataFrame, team: str, report_date: str | dt.date) -> DataFrame:
    """Rows of one team's weekly export; both equalities reach the Parquet scan."""
    return exports.filter((F.col("team") == F.lit(team)) & (F.col("report_date") == F.lit(as_date(report_date))))


def weekly_log(exports: DataFrame, team: str, report_date: str | dt.date) -> DataFrame:
    """One team's weekly ticket log with typed flags, numbers and times.

    Repeated rows stay: every exported row counts. Adds ``created_ts``
    (parsed creation time or null), ``date`` (its calendar date) and
    replaces the flag and minute columns with booleans and doubles.
    """
    return typed(for_team_week(exports, team, report_date))


def typed(exports: DataFrame) -> DataFrame:
    """Flags as booleans, minute columns as doubles (invalid text is null),
    plus the parsed creation time and its date."""
    created = C.parse_export_time("created_at")
    replaced = {name: C.parse_flag(name) for name in FLAG_COLUMNS if name in exports.columns}
    replaced.update({name: C.parse_decimal(name) for name in NUMBER_COLUMNS if name in exports.columns})
    return exports.withColumns(replaced).withColumn("created_ts", created).withColumn(
        "date", F.to_date("created_ts"))


def _number_problem(name: str) -> Column:
    c = F.col(name)
    return F.when(~C.is_missing_number_token(c) & ~C.is_decimal_text(c), F.lit(f"{name} is not a number"))


def _flag_problem(name: str) -> Column:
    c = F.col(name)
    return F.when(c.isNotNull() & ~c.isin("Yes", "No"), F.lit(f"{name} is not Yes/No"))


def validate(exports: DataFrame) -> DataFrame:
    """Every export row with its typed values and a list of ``problems``.

    A row is readable when the list is empty: the creation time parses, the
    minute columns are numbers or a missing-number token, and the flags are
    ``Yes``, ``No`` or null.
    """
    problems = [F.when(C.parse_export_time("created_at").isNull(), F.lit("created_at is not a timestamp"))]
    problems += [_number_problem(n) for n in NUMBER_COLUMNS]
    problems += [_flag_problem(n) for n in FLAG_COLUMNS]
    checked = exports.withColumn("problems", F.array_compact(F.array(*problems)))
    typed_values = {n: C.parse_flag(n) for n in FLAG_COLUMNS}
    typed_values.update({n: C.parse_decimal(n) for n in NUMBER_COLUMNS})
    typed_values["created_at"] = C.parse_export_time("created_at")
    raw = {f"raw_{n}": F.col(n) for n in (*FLAG_COLUMNS, *NUMBER_COLUMNS, "created_at")}
    return checked.withColumns(raw).withColumns(typed_values)


ACCEPTED_COLUMNS = (
    "export_file", "row_no", "team", "report_date", "ticket_id", "client", "owner",
    "initial_department", "shift_id", "created_at", "respond_min", "resolve_min",
    "automation", "miss_sla", "is_partner",
)


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Readable rows, typed, in the accepted-table layout."""
    return validated.filter(F.size("problems") == 0).select(*ACCEPTED_COLUMNS)


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Unreadable rows with their original text and the reasons, joined by ``; ``."""
    return validated.filter(F.size("problems") > 0).select(
        "export_file", "row_no", "team", "report_date", "ticket_id",
        F.col("raw_created_at").alias("created_at"),
        F.col("raw_respond_min").alias("respond_min"), F.col("raw_resolve_min").alias("resolve_min"),
        *[F.col(f"raw_{n}").alias(n) for n in FLAG_COLUMNS],
        F.array_join("problems", "; ").alias("reason"),
    )
