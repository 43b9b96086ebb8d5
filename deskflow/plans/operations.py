"""Change-request and attendance reports.

Both inputs are small weekly sheets; the reports count by weekday and shift
or by shift and date over the whole input in one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.columns import WEEKDAYS
from deskflow.operators.aggregates import crosstab_counts, literal_rows

SHIFT_LABELS = ("S1", "S2", "S3")
# Completed in time, and completed late.
COMPLETED_STATUSES = ("COMP", "COMP-LATE")

# Attendance outcomes and their codes, in any case: on time, late with notice,
# late without, first and second half day, absent.
ATTENDANCE_CODES = {
    "on_time": "P", "late_notice": "LN", "late_no_notice": "LW",
    "half_day_1": "1H", "half_day_2": "2H", "absent": "A",
}


def _by_weekday_and_shift(changes: DataFrame, shifts: Sequence[str]) -> DataFrame:
    counts = crosstab_counts(changes, ["shift_day"], "shift", shifts, [s.lower() for s in shifts])
    spine = literal_rows(changes.sparkSession, [(d, i) for i, d in enumerate(WEEKDAYS)], ["shift_day", "i"])
    # The spine has exactly seven rows.
    joined = F.broadcast(spine).join(counts, "shift_day", "left").orderBy("i")
    return joined.select(F.col("shift_day").alias("day"),
                         *[F.coalesce(F.col(s.lower()), F.lit(0)).cast("bigint").alias(s.lower()) for s in shifts])


def completed_changes(changes: DataFrame, completed: Sequence[str] = COMPLETED_STATUSES,
                      shifts: Sequence[str] = SHIFT_LABELS) -> DataFrame:
    """Change requests with a completed status, per weekday (Sunday to Saturday, zeros kept) and shift."""
    return _by_weekday_and_shift(changes.filter(F.col("status").isin(*completed)), shifts)


def uncompleted_changes(changes: DataFrame, completed: Sequence[str] = COMPLETED_STATUSES,
                        shifts: Sequence[str] = SHIFT_LABELS) -> DataFrame:
    """The remaining change requests, also those without a status, per weekday and shift."""
    return _by_weekday_and_shift(
        changes.filter(F.col("status").isNull() | ~F.col("status").isin(*completed)), shifts)


def attendance_by_shift(attendance: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Per shift and date, how many cells hold each attendance code; a
    zero count is left empty."""
    codes = codes or ATTENDANCE_CODES
    code = F.upper(F.trim("code"))
    aggs = [F.count_if(code == text).cast("bigint").alias(name) for name, text in codes.items()]
    counts = attendance.groupBy("shift", "work_date").agg(*aggs)
    return counts.select("shift", "work_date", *[F.nullif(F.col(n), F.lit(0)).alias(n) for n in codes])


def attendance_from_grid(grid: DataFrame, labels: Sequence[str] = ("employee",)) -> DataFrame:
    """An attendance sheet with a column for each date and shift (``2024-04-07
    S1``) as long rows: the labels, ``work_date``, ``shift`` and ``code``, one
    for every filled cell."""
    cells = grid.unpivot(list(labels), [c for c in grid.columns if c not in labels], "cell", "code")
    part = F.split("cell", " ", 2)
    return cells.where(F.col("code").isNotNull()).select(
        *labels, F.to_date(part[0]).alias("work_date"), part[1].alias("shift"), "code")
