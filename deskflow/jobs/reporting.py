"""The weekly report set of a team, saved as one table per report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import weekly_report as W
from deskflow.session import fresh_work_dir
from deskflow.sources.exports import as_date, weekly_log
from deskflow.sources.files import read_saved_table, write_table
from deskflow.sources.tables import read_table

TEAM = "apps"
SECOND_TEAM = "network"
REPORT_DATE = "2024-04-14"
REPORT_COLUMNS = ("report", "segment", "row_key", "measure", "value", "text")


def weekly_report(spark: SparkSession, tables_dir: str, team: str = TEAM, report_date: str = REPORT_DATE,
                  out_dir: str | None = None, profile: W.ReportProfile = W.APPLICATIONS) -> DataFrame:
    """Every report of a team's week: tickets, KPIs, changes and attendance.

    Under ``out_dir`` (a fresh folder by default) lie the week's typed log
    (``log``), each report with its own columns and a folder per segment
    (``tables/<report>``), and all of them in one long layout (``reports``),
    which is also returned.
    """
    base = out_dir or fresh_work_dir(spark, f"weekly_report_{team}")
    day = as_date(report_date)
    table = lambda name: read_table(spark, tables_dir, name)
    exports = table("ticket_exports")
    log = spark.read.parquet(write_table(weekly_log(exports, team, report_date), f"{base}/log"))
    counts = spark.read.parquet(write_table(W.log_counts(log, profile.key_client_pattern), f"{base}/counts"))
    sheets = [table(name) if profile.operations_reports else None for name in ("change_requests", "attendance")]
    found = (W.log_reports(counts, profile) | W.trend_reports(exports, day, profile)
             | W.sheet_reports(table("scorecards"), *sheets, team, day, profile))
    long = []
    for name, report in found.items():
        path = write_table(report, f"{base}/tables/{name}", partition_by=[W.SEGMENT])
        saved = spark.read.schema(report.schema).parquet(path)
        long.append(W.to_long(saved, name, W.REPORT_KEYS[name]))
    path = write_table(reduce(DataFrame.unionByName, long).coalesce(8), f"{base}/reports", partition_by=["report"])
    return read_saved_table(spark, path, REPORT_COLUMNS)


def network_weekly_report(spark: SparkSession, tables_dir: str, report_date: str = REPORT_DATE,
                          out_dir: str | None = None) -> DataFrame:
    """Every report of the network team's week: the ticket and KPI reports,
    without daily breakdowns, the automation trend, changes and attendance."""
    return weekly_report(spark, tables_dir, SECOND_TEAM, report_date, out_dir, W.NETWORK)
