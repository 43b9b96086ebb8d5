"""The weekly report set of one team, computed from few reads of its log.

Nearly every report counts the same rows by other columns. All these counts
are therefore made in one pass over the saved log with grouping sets, for all
segments at once, and saved: a table whose size follows the clients, shifts,
days and engineers, not the tickets. The reports are then put together from
that table and keep the columns of the standalone reports, after a leading
``segment``:

- ``all`` rows, the key client's rows (``key``) or the other clients' rows
  (``other``); each row of the log is in exactly one of ``key`` and ``other``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from deskflow.functions import columns as C
from deskflow.operators.aggregates import position_by, row_total, share_of_total, with_grand_total
from deskflow.plans import operations as O
from deskflow.plans import reports as R
from deskflow.plans import scorecards as S


@dataclass(frozen=True)
class ReportProfile:
    """What a team's weekly report contains."""
    key_client_pattern: str = "Key Holdings"
    kpi_department: str = "Applications Support"
    # Daily breakdowns, the automation trend, changes and attendance.
    operations_reports: bool = True


APPLICATIONS = ReportProfile()
NETWORK = ReportProfile(kpi_department="Network Operations", operations_reports=False)

SEGMENT = "segment"

# Key columns of each report beside the segment; all other columns are measures.
REPORT_KEYS: dict[str, Sequence[str]] = {
    "volume_by_client": ["client"],
    "volume_by_shift": ["shift_id"],
    "automated_by_client": ["client"],
    "unautomated_by_client": ["client"],
    "automation_coverage": ["label"],
    "automated_misses_by_client": ["client"],
    "misses_by_shift": ["shift_id"],
    "misses_by_client": ["client"],
    "sla_outcome_by_client": ["client"],
    "sla_outcome_by_priority": ["priority"],
    "missed_sla_summary": [],
    "miss_automation_overlap": [],
    "report_date_span": [],
    "engineer_workload": ["owner"],
    "workload_bands": ["owner", "day"],
    "engineer_misses_by_day_client": ["date", "client"],
    "daily_misses_by_owner_kind": ["date"],
    "daily_volume_by_owner_kind": ["date"],
    "daily_volume_by_shift": ["date"],
    "kpi_status": ["team", "report_date", "platform", "department", "metric"],
    "kpi_timeline": ["report_date", "platform", "metric"],
    "sla_trend": ["report_date"],
    "automation_trend": ["report_date"],
    "completed_changes": ["day"],
    "uncompleted_changes": ["day"],
    "attendance_by_shift": ["shift", "work_date"],
}

# The columns by which the log is counted, and the sets in which they are used.
_COUNTED_BY = (SEGMENT, "client", "shift_id", "priority", "date", "owner", "day")
_LEVELS = {"log": (), "client": ("client",), "shift": ("shift_id",), "priority": ("priority",), "date": ("date",),
           "date_client": ("date", "client"), "owner_day": ("owner", "day")}


def is_key_client(pattern: str) -> Column:
    return F.coalesce(F.col("client").contains(pattern), F.lit(False))


def log_counts(log: DataFrame, key_pattern: str) -> DataFrame:
    """All counts the reports need, in one pass: a row for each segment,
    ``level`` (the columns counted by) and value of these columns."""
    missed, automated = F.col("miss_sla") == F.lit(True), F.col("automation") == F.lit(True)
    kind = C.owner_kind("owner", C.BOT_OWNER_PATTERN)
    shift, dated, not_bot = F.col("shift_id"), F.col("date").isNotNull(), F.coalesce(kind != F.lit("bot"), F.lit(True))
    flags = {
        "tickets": F.lit(True), "with_client": F.col("client").isNotNull(), "missed": missed,
        "met": F.col("miss_sla") == F.lit(False), "automated": automated,
        "unautomated": F.col("automation") == F.lit(False), "automated_missed": missed & automated,
        "automated_with_client": automated & F.col("client").isNotNull(),
        "unautomated_with_client": (F.col("automation") == F.lit(False)) & F.col("client").isNotNull(),
        "engineer": dated & (kind == F.lit("engineer")), "bot": dated & (kind == F.lit("bot")),
        "engineer_misses": dated & missed & (kind == F.lit("engineer")),
        "bot_misses": dated & missed & (kind == F.lit("bot")),
        "not_bot": not_bot & F.col("created_ts").isNotNull(), "not_bot_misses": missed & not_bot,
        "shift_1": shift == 1, "shift_2": shift == 2, "shift_3": shift >= 3,
    }
    segments = F.array(F.lit("all"), F.when(is_key_client(key_pattern), F.lit("key")).otherwise(F.lit("other")))
    rows = log.select(
        F.explode(segments).alias(SEGMENT), "client", "shift_id", "priority", "date", F.col("date").alias("__date"),
        F.coalesce("owner", F.lit("No Owner")).alias("owner"), C.weekday_name("created_ts").alias("day"),
        *[flag.alias(f"__{name}") for name, flag in flags.items()])
    sets = {level: (SEGMENT, *columns) for level, columns in _LEVELS.items()}
    # The grouping id has a bit for each column that a set leaves out.
    last = len(_COUNTED_BY) - 1
    ids = {level: sum(1 << (last - i) for i, c in enumerate(_COUNTED_BY) if c not in columns)
           for level, columns in sets.items()}
    counts = rows.groupingSets(list(sets.values()), *_COUNTED_BY).agg(
        F.grouping_id().alias("__id"), F.min("__date").alias("first_date"), F.max("__date").alias("last_date"),
        *[F.count_if(f"__{name}").cast("bigint").alias(f"n_{name}") for name in flags])
    level = F.coalesce(*[F.when(F.col("__id") == number, F.lit(name)) for name, number in ids.items()])
    return counts.withColumn("level", level).drop("__id")


def log_reports(counts: DataFrame, profile: ReportProfile) -> dict[str, DataFrame]:
    """The reports on a week's tickets, from the counts of ``log_counts``."""
    by = [SEGMENT]

    def rows(level: str, keys: Sequence[str], **columns: str) -> DataFrame:
        """Counts of one level under their report names; missing keys are left out."""
        found = counts.where(F.col("level") == level)
        for key in keys:
            found = found.where(F.col(key).isNotNull())
        return found.select(SEGMENT, *keys, *[F.col(f"n_{source}").alias(name) for name, source in columns.items()])

    def with_total(level: str, key: str, source: str) -> DataFrame:
        return with_grand_total(rows(level, [key], tickets=source).where("tickets > 0"), "tickets", by=by).select(
            SEGMENT, key, "tickets", "total")

    volume = position_by(share_of_total(rows("client", ["client"], tickets="tickets"), "tickets", by=by),
                         [F.desc("tickets"), F.asc("client")], by=by)
    shifts = with_grand_total(rows("shift", ["shift_id"], tickets="with_client"), "tickets", by=by)
    coverage = rows("log", [], present="automated_with_client", missing="unautomated_with_client").unpivot(
        by, ["present", "missing"], "label", "tickets").where("tickets > 0")
    outcome = rows("client", ["client"], met="met", missed="missed").withColumn("__both", F.col("met") + F.col("missed"))
    priority = counts.where("level = 'priority'").select(
        SEGMENT, "priority", F.col("n_tickets").alias("tickets"), F.col("n_met").alias("met"),
        F.col("n_missed").alias("missed"), (F.col("n_missed") / F.col("n_tickets")).alias("missed_share"))
    # One name per client with a miss: bounded by the client accounts.
    missing_clients = rows("client", ["client"], missed="missed").where("missed > 0").groupBy(SEGMENT).agg(
        F.sort_array(F.collect_set("client")).alias("clients"))
    summary = rows("log", [], misses="missed").join(missing_clients, SEGMENT, "left").select(
        SEGMENT, "misses", F.coalesce("clients", F.array().cast("array<string>")).alias("clients"))
    work = rows("owner_day", ["owner", "day"], tickets="not_bot").where(f"{SEGMENT} = 'key' AND tickets > 0")
    pivot = work.groupBy(SEGMENT, "owner").agg(*[
        F.coalesce(F.sum(F.when(F.col("day") == day, F.col("tickets"))), F.lit(0)).cast("bigint").alias(name)
        for day, name in zip(C.WEEKDAYS, R.WEEKDAY_COLUMNS)])
    workload = pivot.withColumn("total", row_total(R.WEEKDAY_COLUMNS))
    found = {
        "volume_by_client": volume.select(SEGMENT, "client", "tickets", "share", F.col("position").cast("int")),
        "volume_by_shift": shifts.select(SEGMENT, "shift_id", "tickets", "total"),
        "automated_by_client": with_total("client", "client", "automated"),
        "unautomated_by_client": with_total("client", "client", "unautomated"),
        "automation_coverage": coverage,
        "automated_misses_by_client": with_total("client", "client", "automated_missed"),
        "misses_by_shift": with_total("shift", "shift_id", "missed"),
        "misses_by_client": with_total("client", "client", "missed"),
        "sla_outcome_by_client": with_grand_total(outcome, "__both", by=by).drop("__both"),
        "sla_outcome_by_priority": priority,
        "missed_sla_summary": summary,
        "miss_automation_overlap": rows("log", [], missed="missed", automated="automated", both="automated_missed"),
        "report_date_span": counts.where("level = 'log'").select(SEGMENT, "first_date", "last_date"),
        "engineer_workload": workload,
        "workload_bands": R.workload_bands(workload).select(F.lit("key").alias(SEGMENT), "*"),
        "engineer_misses_by_day_client": rows("date_client", ["date", "client"], misses="not_bot_misses").where(
            f"{SEGMENT} = 'other' AND misses > 0"),
    }
    if profile.operations_reports:
        days = lambda **columns: rows("date", ["date"], tickets="tickets", **columns).where(f"{SEGMENT} = 'key'")
        found |= {
            "daily_misses_by_owner_kind": days(engineer_misses="engineer_misses", bot_misses="bot_misses").where(
                "engineer_misses + bot_misses > 0"),
            "daily_volume_by_owner_kind": days(engineer="engineer", bot="bot").where("engineer + bot > 0"),
            "daily_volume_by_shift": days(shift_1="shift_1", shift_2="shift_2", shift_3="shift_3"),
        }
    return found


def trend_reports(exports: DataFrame, report_date, profile: ReportProfile) -> dict[str, DataFrame]:
    """SLA and automation over all loaded weeks up to the reported one, each for
    the clients of its segment, from one pass over the exports."""
    key = is_key_client(profile.key_client_pattern)
    segment = F.when(key, F.lit("key")).otherwise(F.lit("other")).alias(SEGMENT)
    weeks = exports.where(F.col("report_date") <= F.lit(report_date)).groupBy(segment, "report_date").agg(
        *[F.count_if(F.col(column) == text).cast("bigint").alias(name) for name, column, text in (
            ("met", "miss_sla", "No"), ("missed", "miss_sla", "Yes"),
            ("present", "automation", "Yes"), ("missing", "automation", "No"))])
    found = {"sla_trend": weeks.where(f"{SEGMENT} = 'other'").select(SEGMENT, "report_date", "met", "missed")}
    if profile.operations_reports:
        found["automation_trend"] = weeks.where(f"{SEGMENT} = 'key'").select(SEGMENT, "report_date", "present", "missing")
    return found


def sheet_reports(scorecards: DataFrame, changes: DataFrame | None, attendance: DataFrame | None, team: str,
                  report_date, profile: ReportProfile) -> dict[str, DataFrame]:
    """KPIs of the week's scorecard and over time, and the week's changes and attendance."""
    this_week = F.col("report_date") == F.lit(report_date)
    found = {"kpi_status": S.kpi_status(scorecards.where((F.col("team") == team) & this_week)),
             "kpi_timeline": S.kpi_timeline(scorecards, profile.kpi_department)}
    if profile.operations_reports:
        week = changes.where(this_week)
        day = F.datediff(F.lit(report_date), F.col("work_date"))
        found |= {"completed_changes": O.completed_changes(week), "uncompleted_changes": O.uncompleted_changes(week),
                  "attendance_by_shift": O.attendance_by_shift(attendance.where(day.between(1, 7)))}
    return {name: report.select(F.lit("all").alias(SEGMENT), "*") for name, report in found.items()}


def to_long(df: DataFrame, report: str, keys: Sequence[str]) -> DataFrame:
    """One report in the layout that all share: ``report, segment, row_key,
    measure, value, text``. ``row_key`` joins the key columns with ``|``;
    ``value`` holds numbers, ``text`` other results such as colour bands."""
    measures = [f for f in df.schema.fields if f.name not in (SEGMENT, *keys)]
    row_key = F.array_join(F.array(*[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).cast("array<string>"), "|")
    entries = []
    for f in measures:
        if isinstance(f.dataType, NumericType):
            value, text = F.col(f.name).cast("double"), F.lit(None).cast("string")
        elif f.dataType.typeName() == "array":
            value, text = F.size(f.name).cast("double"), F.array_join(f.name, "|")
        else:
            value, text = F.lit(None).cast("double"), F.col(f.name).cast("string")
        entries.append(F.struct(F.lit(f.name).alias("measure"), value.alias("value"), text.alias("text")))
    return df.select(F.lit(report).alias("report"), SEGMENT, row_key.alias("row_key"), F.inline(F.array(*entries)))
