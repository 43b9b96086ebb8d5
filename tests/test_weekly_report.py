"""The weekly report set agrees with the standalone reports, segment by segment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskflow.jobs import reporting
from deskflow.plans import reports as R
from deskflow.plans import scorecards as S
from deskflow.plans import weekly_report as W
from deskflow.sources.exports import typed, weekly_log
from deskflow.sources.tables import read_table
from table_folders import data_dir

# Standalone reports that take a team's log, with the segments they appear in.
EVERY = ("all", "key", "other")
ON_LOG = {
    "volume_by_client": (R.volume_by_client, EVERY), "volume_by_shift": (R.volume_by_shift, EVERY),
    "automated_by_client": (R.automated_by_client, EVERY), "unautomated_by_client": (R.unautomated_by_client, EVERY),
    "automation_coverage": (R.automation_coverage, EVERY),
    "automated_misses_by_client": (R.automated_misses_by_client, EVERY), "misses_by_shift": (R.misses_by_shift, EVERY),
    "misses_by_client": (R.misses_by_client, EVERY), "sla_outcome_by_client": (R.sla_outcome_by_client, EVERY),
    "sla_outcome_by_priority": (R.sla_outcome_by_priority, EVERY), "missed_sla_summary": (R.missed_sla_summary, EVERY),
    "miss_automation_overlap": (R.miss_automation_overlap, EVERY), "report_date_span": (R.report_date_span, EVERY),
    "engineer_misses_by_day_client": (R.engineer_misses_by_day_client, ("other",)),
    "engineer_workload": (lambda log: R.engineer_workload(log, "Key Holdings"), ("key",)),
    "workload_bands": (lambda log: R.workload_bands(R.engineer_workload(log, "Key Holdings")), ("key",)),
}
DAILY = {
    "daily_misses_by_owner_kind": (R.daily_misses_by_owner_kind, ("key",)),
    "daily_volume_by_owner_kind": (R.daily_volume_by_owner_kind, ("key",)),
    "daily_volume_by_shift": (R.daily_volume_by_shift, ("key",)),
}
OTHERS = {"kpi_status", "kpi_timeline", "sla_trend"}
FIRST_TEAM_ONLY = {"automation_trend", "completed_changes", "uncompleted_changes", "attendance_by_shift"}


def _rows(df) -> list[str]:
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("team,job,expected", [("apps", reporting.weekly_report, ON_LOG | DAILY),
                                               ("network", reporting.network_weekly_report, ON_LOG)])
def test_saved_tables_equal_standalone_reports(spark, scratch, team, job, expected, tables):
    folder = f"{data_dir()}/{tables}"
    long = job(spark, folder, out_dir=scratch)
    names = {r.report for r in long.select("report").distinct().collect()}
    only_first = FIRST_TEAM_ONLY if team == "apps" else set()
    assert names == set(expected) | OTHERS | only_first

    log = weekly_log(read_table(spark, folder, "ticket_exports"), team, "2024-04-14").cache()
    key = F.coalesce(F.col("client").contains("Key Holdings"), F.lit(False))
    parts = {"all": log, "key": log.where(key), "other": log.where(~key)}
    for name, (report, segments) in expected.items():
        saved = spark.read.parquet(f"{scratch}/tables/{name}")
        assert {r.segment for r in saved.select("segment").distinct().collect()} <= set(segments), name
        for segment in segments:
            alone = report(parts[segment])
            assert _rows(saved.where(F.col("segment") == segment).select(*alone.columns)) == _rows(alone), (name, segment)
    department = "Applications Support" if team == "apps" else "Network Operations"
    timeline = S.kpi_timeline(read_table(spark, folder, "scorecards"), department)
    assert _rows(spark.read.parquet(f"{scratch}/tables/kpi_timeline").drop("segment")) == _rows(timeline)


def test_trends_cover_exactly_the_clients_of_their_segment(spark, sf001):
    exports = read_table(spark, sf001, "ticket_exports")
    trend = W.trend_reports(exports, "2024-04-14", W.APPLICATIONS)
    other = exports.where("report_date <= '2024-04-14' AND (client IS NULL OR NOT contains(client, 'Key Holdings'))")
    met = {r.report_date: r["count"] for r in other.where("miss_sla = 'No'").groupBy("report_date").count().collect()}
    rows = trend["sla_trend"].collect()
    assert {r.report_date: r.met for r in rows} == met and {r.segment for r in rows} == {"other"}


def test_log_is_read_once_for_all_counts(spark, sf001):
    log = weekly_log(read_table(spark, sf001, "ticket_exports"), "apps", "2024-04-14")
    plan = W.log_counts(log, "Key Holdings")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_grouped_reports_equal_single_week_reports(spark, sf001):
    exports = read_table(spark, sf001, "ticket_exports")
    grouped = R.volume_by_client(typed(exports), by=("team", "report_date")).filter(
        (F.col("team") == "apps") & (F.col("report_date") == "2024-04-14")).drop("team", "report_date")
    single = R.volume_by_client(weekly_log(exports, "apps", "2024-04-14"))
    assert sorted(tuple(r) for r in grouped.collect()) == sorted(tuple(r) for r in single.collect())
    shifts = R.misses_by_shift(typed(exports), by=("team",)).filter(F.col("team") == "apps")
    assert shifts.select("total").distinct().count() == 1
