"""Clean-up jobs over exported ticket-log sheets and weekly scorecards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import exports as X
from deskflow.plans import scorecards as S
from deskflow.plans.sql_export import export_sql
from deskflow.session import fresh_work_dir
from deskflow.sources import exports as E
from deskflow.sources.files import read_saved_table, write_table
from deskflow.sources.tables import SCHEMAS, read_table

TEAM = "apps"
SUPPORT_PATTERN = "Support"
DEPARTMENT_PREFIX = "Applications"
RENAME_PATTERN = r"(Orbis|Nimbla) (\w+)"
RENAME_REPLACEMENT = "$2 of $1"
SALES_PATTERN = "Sales.*"
SALES_VALUE = "Sales"
KEY_CLIENT = "Key Holdings Prime"
KPI_DEPARTMENT = "Applications Support"

EXPORT_COLUMNS = [c.split()[0] for c in SCHEMAS["ticket_exports"].split(", ")]

# SQL pieces shared by the statements below (DuckDB dialect).
_CREATED_TS = (
    "CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(created_at, '%m/%d/%Y %H:%M') END"
)
_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DECIMAL}) THEN CAST({c} AS DOUBLE) END"


def _flag(c: str) -> str:
    return f"CASE {c} WHEN 'Yes' THEN true WHEN 'No' THEN false END"


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_exports")


TEAM_LOG_COLUMNS = ("export_file", "row_no", "report_date", "ticket_id", "client", "owner", "created_at",
                    "respond_min", "resolve_min", "day", "hour", "date")


def team_ticket_log(spark: SparkSession, tables_dir: str, team: str = TEAM,
                    department_pattern: str = SUPPORT_PATTERN, out_dir: str | None = None) -> DataFrame:
    """A team's merged weekly logs with weekday, nearest hour and date,
    saved as a table partitioned by report date and read back."""
    log = X.team_ticket_log(_exports(spark, tables_dir), team, department_pattern)
    path = write_table(log, out_dir or fresh_work_dir(spark, "team_ticket_log"), partition_by=["report_date"])
    return read_saved_table(spark, path, TEAM_LOG_COLUMNS)


TEAM_TICKET_LOG_SQL = f"""
WITH t AS (SELECT *, {_CREATED_TS} AS ts FROM ticket_exports
           WHERE team = 'apps' AND regexp_matches(initial_department, 'Support'))
SELECT export_file, row_no, report_date, ticket_id, client, owner, ts AS created_at,
       {_number('respond_min')} AS respond_min, {_number('resolve_min')} AS resolve_min,
       dayname(ts) AS day,
       lpad(CAST(CAST(round_even((epoch_us(ts) - epoch_us(date_trunc('day', ts))) / 3600000000.0, 0)
            AS INTEGER) % 24 AS VARCHAR), 2, '0') || ':00' AS hour,
       CAST(ts AS DATE) AS date
FROM t
"""


def hourly_log(spark: SparkSession, tables_dir: str, department_prefix: str = DEPARTMENT_PREFIX) -> DataFrame:
    """Rows of one department (by prefix) with weekday, truncated hour and
    the time text without seconds."""
    return X.hourly_log(_exports(spark, tables_dir), department_prefix)


HOURLY_LOG_SQL = f"""
WITH t AS (SELECT *, {_CREATED_TS} AS ts FROM ticket_exports
           WHERE regexp_matches(initial_department, '^(?:Applications)'))
SELECT export_file, row_no, ticket_id, initial_department,
       regexp_replace(created_at, ':[^:]*$', '') AS created_text,
       dayname(ts) AS day, strftime(ts, '%H') || ':00' AS hour
FROM t
"""


def dedupe_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats of export rows collapsed, with their number of copies."""
    return X.dedupe_rows(_exports(spark, tables_dir),
                         ["export_file", "row_no", "team", "report_date", "ticket_id", "client"])


DEDUPE_EXPORT_ROWS_SQL = f"""
SELECT export_file, row_no, team, report_date, ticket_id, client, CAST(count(*) AS BIGINT) AS copies
FROM ticket_exports GROUP BY {', '.join(EXPORT_COLUMNS)}
"""


def split_created_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's creation time as a US-style date text and a time text."""
    return X.split_created_date_time(_exports(spark, tables_dir))


SPLIT_CREATED_DATE_TIME_SQL = f"""
WITH t AS (SELECT *, {_CREATED_TS} AS ts FROM ticket_exports)
SELECT export_file, row_no, ticket_id, strftime(ts, '%m-%d-%Y') AS created_date,
       strftime(ts, '%H:%M:%S') AS created_time
FROM t
"""


def rename_clients_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = RENAME_PATTERN,
                              replacement: str = RENAME_REPLACEMENT) -> DataFrame:
    """Rows whose client matches the pattern from its start, with the client rewritten."""
    rows = X.match_substitute(_exports(spark, tables_dir), "client", pattern, replacement, out_col="client_new")
    return rows.select("export_file", "row_no", "client", "client_new")


RENAME_CLIENTS_BY_PATTERN_SQL = r"""
SELECT export_file, row_no, client,
       regexp_replace(client, '(Orbis|Nimbla) (\w+)', '\2 of \1', 'g') AS client_new
FROM ticket_exports WHERE regexp_matches(client, '^(?:(Orbis|Nimbla) (\w+))')
"""


def replace_department_where(spark: SparkSession, tables_dir: str, pattern: str = SALES_PATTERN,
                             value: str = SALES_VALUE) -> DataFrame:
    """Initial departments matching the pattern overwritten with one value; all rows kept."""
    rows = X.replace_where(_exports(spark, tables_dir), "initial_department", pattern, value)
    return rows.select("export_file", "row_no", "initial_department")


REPLACE_DEPARTMENT_WHERE_SQL = """
SELECT export_file, row_no,
       CASE WHEN regexp_matches(initial_department, '^(?:Sales.*)') THEN 'Sales'
            ELSE initial_department END AS initial_department
FROM ticket_exports
"""


def distinct_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report dates present for each team."""
    return X.distinct_report_dates(_exports(spark, tables_dir))


DISTINCT_REPORT_DATES_SQL = "SELECT DISTINCT team, report_date FROM ticket_exports"


def automation_trend(spark: SparkSession, tables_dir: str, client: str = KEY_CLIENT) -> DataFrame:
    """Per report date, the key client's tickets with automation present or missing."""
    return X.automation_trend(_exports(spark, tables_dir), client)


AUTOMATION_TREND_SQL = """
SELECT report_date, CAST(count(*) FILTER (WHERE automation = 'Yes') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE automation = 'No') AS BIGINT) AS missing
FROM ticket_exports WHERE client = 'Key Holdings Prime' GROUP BY report_date
"""


def sla_trend(spark: SparkSession, tables_dir: str, excluded_client: str = KEY_CLIENT) -> DataFrame:
    """Per report date, tickets of all other clients that met or missed the SLA."""
    return X.sla_trend(_exports(spark, tables_dir), excluded_client)


SLA_TREND_SQL = """
SELECT report_date, CAST(count(*) FILTER (WHERE miss_sla = 'No') AS BIGINT) AS met,
       CAST(count(*) FILTER (WHERE miss_sla = 'Yes') AS BIGINT) AS missed
FROM ticket_exports WHERE client <> 'Key Holdings Prime' GROUP BY report_date
"""


def validate_ticket_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed export rows: readable rows go to an accepted table, the others to
    a quarantine table with the reason; returns the accepted table.

    The validation result is computed once and saved, then split into the
    two tables, so the parse runs a single time over the input.
    """
    base = out_dir or fresh_work_dir(spark, "validated_exports")
    checked = write_table(E.validate(_exports(spark, tables_dir)), f"{base}/checked")
    validated = spark.read.parquet(checked)
    write_table(E.quarantined_rows(validated), f"{base}/quarantine")
    accepted = write_table(E.accepted_rows(validated), f"{base}/accepted")
    return read_saved_table(spark, accepted, list(E.ACCEPTED_COLUMNS))


def _valid_number(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('Null', 'null', 'NaN', 'None') OR regexp_full_match({c}, {_DECIMAL}))"


VALIDATE_TICKET_EXPORTS_SQL = f"""
SELECT export_file, row_no, team, report_date, ticket_id, client, owner, initial_department, shift_id,
       {_CREATED_TS} AS created_at, {_number('respond_min')} AS respond_min,
       {_number('resolve_min')} AS resolve_min, {_flag('automation')} AS automation,
       {_flag('miss_sla')} AS miss_sla, {_flag('is_partner')} AS is_partner
FROM ticket_exports
WHERE ({_CREATED_TS}) IS NOT NULL AND {_valid_number('respond_min')} AND {_valid_number('resolve_min')}
  AND coalesce(automation, 'Yes') IN ('Yes', 'No') AND coalesce(is_correlated, 'Yes') IN ('Yes', 'No')
  AND coalesce(is_master, 'Yes') IN ('Yes', 'No') AND coalesce(miss_sla, 'Yes') IN ('Yes', 'No')
  AND coalesce(is_partner, 'Yes') IN ('Yes', 'No')
"""


def drop_empty_export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export table without the columns that hold no value at all."""
    return X.drop_empty_columns(_exports(spark, tables_dir))


def kpi_timeline(spark: SparkSession, tables_dir: str, department: str = KPI_DEPARTMENT) -> DataFrame:
    """Per report date and platform, the mean of six KPIs of one department."""
    return S.kpi_timeline(read_table(spark, tables_dir, "scorecards"), department)


KPI_TIMELINE_SQL = "WITH r AS (SELECT * FROM scorecards WHERE department = 'Applications Support' " \
    "AND platform <> 'BLANK'),\nu AS (" + "\nUNION ALL ".join(
        f"SELECT report_date, platform, '{m}' AS metric, {_number(m)} AS value FROM r"
        for m in S.TIMELINE_METRICS) + """)
SELECT report_date, platform, metric, coalesce(avg(value), 0.0) AS value
FROM u GROUP BY report_date, platform, metric
"""


def kpi_table_by_platform(spark: SparkSession, tables_dir: str, department: str = KPI_DEPARTMENT) -> DataFrame:
    """The wide KPI table of one department: every report date by every platform."""
    return S.kpi_table(read_table(spark, tables_dir, "scorecards"), department)


KPI_TABLE_BY_PLATFORM_SQL = """
WITH r AS (SELECT * FROM scorecards WHERE department = 'Applications Support')
SELECT d.report_date, p.platform, """ + ", ".join(
    f"coalesce(avg({_number('r.' + m)}), 0.0) AS {m}" for m in S.TIMELINE_METRICS) + """
FROM (SELECT DISTINCT report_date FROM r WHERE report_date IS NOT NULL) d
CROSS JOIN (SELECT DISTINCT platform FROM r WHERE platform <> 'BLANK') p
LEFT JOIN r ON r.report_date = d.report_date AND r.platform = p.platform
GROUP BY d.report_date, p.platform
"""


def kpi_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red or green status of every KPI cell of the weekly scorecards."""
    return S.kpi_status(read_table(spark, tables_dir, "scorecards"))


_RED = " ".join(f"WHEN metric = '{m}' THEN coalesce(value {op} {bound}, false)"
                for m, (op, bound) in S.KPI_RED_RULES.items())

KPI_STATUS_SQL = "WITH u AS (" + "\nUNION ALL ".join(
    f"SELECT team, report_date, platform, department, '{m}' AS metric, {_number(m)} AS value FROM scorecards"
    for m in S.SCORECARD_METRICS) + f""")
SELECT team, report_date, platform, department, metric, value,
       CASE WHEN (CASE {_RED} ELSE false END) THEN 'red' ELSE 'green' END AS status
FROM u
"""


# A typical caller statement: resolved and open tickets per client since a date.
CLIENT_TICKETS_STATEMENT = """
SELECT a.name AS client, count(*) AS tickets, count_if(t.is_resolved) AS resolved
FROM tickets t JOIN accounts a ON a.account_id = t.account_id
WHERE t.created_at >= :since
GROUP BY a.name
"""


def run_caller_sql_export(spark: SparkSession, tables_dir: str, statement: str = CLIENT_TICKETS_STATEMENT,
                          args: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Run a caller's SQL over the registered tables and write it as CSV."""
    params = args if args is not None else {"since": dt.datetime(2024, 3, 1)}
    return export_sql(spark, tables_dir, statement, out_dir or fresh_work_dir(spark, "sql_export"), params)


RUN_CALLER_SQL_EXPORT_SQL = """
SELECT a.name AS client, count(*) AS tickets, count_if(t.is_resolved) AS resolved
FROM tickets t JOIN accounts a ON a.account_id = t.account_id
WHERE t.created_at >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY a.name
"""
