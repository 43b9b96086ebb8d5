"""Typed loading of the service-desk tables.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. The
declared schemas below are the contract between the extract jobs and every
report: reading with a declared schema skips schema inference and makes a
type drift in the files fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names and types of every table the jobs read (Spark DDL).
SCHEMAS: dict[str, str] = {
    "accounts": "account_id BIGINT, name STRING, theme_id BIGINT",
    "staff": (
        "login_id BIGINT, username STRING, first_name STRING, last_name STRING, "
        "department_id BIGINT, shift_id INT, office_id BIGINT, availability_id BIGINT"
    ),
    "org_units": "unit_id BIGINT, unit_type STRING, name STRING, description STRING",
    "tickets": (
        "ticket_id BIGINT, master_ticket_id BIGINT, account_id BIGINT, owner_id BIGINT, "
        "creator STRING, status_id BIGINT, criticality_id BIGINT, department_id BIGINT, "
        "queue_id BIGINT, subject STRING, created_at TIMESTAMP_NTZ, is_resolved BOOLEAN, "
        "respond_seconds BIGINT, resolve_seconds BIGINT"
    ),
    "ticket_history": (
        "history_id BIGINT, ticket_id BIGINT, status_id BIGINT, queue_id BIGINT, "
        "department_id BIGINT, action STRING, action_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ"
    ),
    "ticket_links": (
        "link_id BIGINT, ticket_id BIGINT, kind STRING, ref_id BIGINT, host STRING, "
        "state STRING, linked_at TIMESTAMP_NTZ"
    ),
    "case_transactions": (
        "transaction_id BIGINT, case_id BIGINT, object_type STRING, kind STRING, "
        "created_at TIMESTAMP_NTZ, attachments ARRAY<STRING>"
    ),
    "availability_history": (
        "change_id BIGINT, login_id BIGINT, status STRING, changed_at TIMESTAMP_NTZ"
    ),
    "call_sessions": (
        "call_id BIGINT, account_id BIGINT, login_id BIGINT, hotline_id BIGINT, "
        "caller_number STRING, status STRING, queued_at TIMESTAMP_NTZ, "
        "bridged_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ"
    ),
    "call_log": "log_id BIGINT, call_id BIGINT, event_at TIMESTAMP_NTZ, text STRING",
    "ticket_exports": (
        "export_file STRING, row_no BIGINT, team STRING, report_date DATE, client STRING, "
        "ticket_type STRING, case_id BIGINT, ticket_id BIGINT, master_ticket_id BIGINT, "
        "automation STRING, is_correlated STRING, is_master STRING, "
        "correlated_count BIGINT, update_count BIGINT, handoff_count BIGINT, "
        "owner STRING, creator STRING, priority STRING, subject STRING, "
        "initial_department STRING, pickup_department STRING, created_at STRING, "
        "queue STRING, initial_queue STRING, respond_min STRING, resolve_min STRING, "
        "miss_sla STRING, shift_id BIGINT, is_partner STRING"
    ),
    "change_requests": "change_id BIGINT, report_date DATE, status STRING, shift_day STRING, shift STRING",
    "attendance": (
        "attendance_id BIGINT, login_id BIGINT, employee STRING, work_date DATE, shift STRING, code STRING"
    ),
    "scorecards": (
        "team STRING, report_date DATE, platform STRING, department STRING, "
        "score STRING, respond_min STRING, resolve_min STRING, sla_misses STRING, "
        "qos STRING, stale_tickets STRING, asa_sec STRING, ticket_variance STRING, "
        "asa_variance STRING, ar_pct STRING"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one table from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Load several tables at once, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}
