"""Counts over the weekly change-request and attendance sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import operations as O
from deskflow.sources.tables import read_table


def completed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed change requests per weekday and shift."""
    return O.completed_changes(read_table(spark, tables_dir, "change_requests"))


def uncompleted_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests not completed, per weekday and shift."""
    return O.uncompleted_changes(read_table(spark, tables_dir, "change_requests"))


def _changes_sql(condition: str) -> str:
    counts = ", ".join(f"CAST(count(*) FILTER (WHERE c.shift = '{s}') AS BIGINT) AS {s.lower()}" for s in O.SHIFT_LABELS)
    return f"""
SELECT d.day, {counts}
FROM (SELECT unnest(['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']) AS day) d
LEFT JOIN change_requests c ON c.shift_day = d.day AND {condition}
GROUP BY d.day
"""


COMPLETED_CHANGES_SQL = _changes_sql("c.status IN ('COMP', 'COMP-LATE')")
UNCOMPLETED_CHANGES_SQL = _changes_sql("coalesce(c.status NOT IN ('COMP', 'COMP-LATE'), true)")


def attendance_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time, late, half-day and absent cells per shift and date."""
    return O.attendance_by_shift(read_table(spark, tables_dir, "attendance"))


ATTENDANCE_BY_SHIFT_SQL = "SELECT shift, work_date, " + ", ".join(
    f"nullif(count(*) FILTER (WHERE upper(trim(code)) = '{code}'), 0) AS {name}"
    for name, code in O.ATTENDANCE_CODES.items()) + " FROM attendance GROUP BY shift, work_date"
