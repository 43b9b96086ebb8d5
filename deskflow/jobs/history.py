"""Load-once weekly history jobs for ticket logs and KPI scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import history as H
from deskflow.plans.scorecards import SNAPSHOT_METRICS, scorecard_snapshot_rows
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

TICKET_SNAPSHOT_COLUMNS = ("team", "report_date", "export_file", "row_no", "ticket_id", "client")
SCORECARD_SNAPSHOT_COLUMNS = ("team", "report_date", "platform", "department", *SNAPSHOT_METRICS)


def append_ticket_snapshot(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Load every team's weekly ticket logs into the history once per report
    date; dates already there are skipped. Returns the history."""
    path = history_path or fresh_work_dir(spark, "ticket_history_snapshots")
    H.append_snapshots(spark, read_table(spark, tables_dir, "ticket_exports").select(*TICKET_SNAPSHOT_COLUMNS), path)
    return H.read_history(spark, path, TICKET_SNAPSHOT_COLUMNS)


APPEND_TICKET_SNAPSHOT_SQL = """
SELECT team, report_date, export_file, row_no, ticket_id, client FROM ticket_exports
"""


def append_scorecard_snapshot(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Load every team's weekly scorecard into the scorecard history once per
    report date, metrics typed; returns the history."""
    path = history_path or fresh_work_dir(spark, "scorecard_history")
    H.append_snapshots(spark, scorecard_snapshot_rows(read_table(spark, tables_dir, "scorecards")), path)
    return H.read_history(spark, path, SCORECARD_SNAPSHOT_COLUMNS)


_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

APPEND_SCORECARD_SNAPSHOT_SQL = "SELECT team, report_date, platform, department, " + ", ".join(
    f"CASE WHEN regexp_full_match({m}, {_DECIMAL}) THEN CAST({m} AS DOUBLE) END AS {m}" for m in SNAPSHOT_METRICS
) + " FROM scorecards"
