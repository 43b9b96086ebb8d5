"""Jobs that watch over the desk and its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import oversight as V
from deskflow.session import fresh_work_dir
from deskflow.sources.files import write_table
from deskflow.sources.tables import read_table, read_tables


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's monitoring alerts in episodes, and the tickets and clients each cost."""
    return V.alert_episodes(*_t(spark, tables_dir, "ticket_links", "tickets"))


ALERT_EPISODES_SQL = """
WITH a AS (SELECT *, lag(linked_at) OVER (PARTITION BY host ORDER BY linked_at, link_id) AS before FROM ticket_links
           WHERE kind = 'monitor' AND host IS NOT NULL AND state <> 'UNKNOWN'),
e AS (SELECT *, sum(CASE WHEN before IS NULL OR linked_at > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY host ORDER BY linked_at, link_id) AS episode FROM a)
SELECT e.host, min(e.linked_at) AS started_at, max(e.linked_at) AS ended_at, count(*) AS alerts,
       count(*) FILTER (WHERE e.state = 'CRITICAL') AS critical_alerts, count(DISTINCT e.ticket_id) AS tickets,
       count(DISTINCT e.ticket_id) FILTER (WHERE NOT t.is_resolved) AS open_tickets, count(DISTINCT t.account_id) AS accounts
FROM e LEFT JOIN tickets t USING (ticket_id) GROUP BY e.host, e.episode
"""


def hourly_call_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callers waiting against engineers available, hour by hour."""
    return V.hourly_call_cover(*_t(spark, tables_dir, "call_sessions", "availability_history"))


HOURLY_CALL_COVER_SQL = """
WITH c AS (SELECT login_id, changed_at, arg_max(coalesce(status, ''), change_id) AS status FROM availability_history
           GROUP BY login_id, changed_at),
s AS (SELECT queued_at AS b, coalesce(bridged_at, ended_at) AS e, 1 AS w, 0 AS a FROM call_sessions
      UNION ALL
      SELECT b, e, 0, 1 FROM (SELECT changed_at AS b, status,
                                     lead(changed_at) OVER (PARTITION BY login_id ORDER BY changed_at) AS e FROM c)
      WHERE lower(status) = 'available'),
h AS (SELECT s.*, g.h FROM s, generate_series(date_trunc('hour', b), date_trunc('hour', e - INTERVAL 1 MICROSECOND),
                                              INTERVAL 1 HOUR) g(h) WHERE e > b),
p AS (SELECT h, greatest(b, h) AS t, w, a FROM h UNION ALL SELECT h, least(e, h + INTERVAL 1 HOUR), -w, -a FROM h),
i AS (SELECT h, t, sum(w) AS w, sum(a) AS a FROM p GROUP BY h, t),
l AS (SELECT h, sum(w) OVER o AS w, sum(a) OVER o AS a, coalesce(epoch_us(lead(t) OVER o) - epoch_us(t), 0) AS n
      FROM i WINDOW o AS (PARTITION BY h ORDER BY t))
SELECT h AS hour, CAST(sum(w * n) // 1000000 AS BIGINT) AS waiting_seconds,
       CAST(sum(a * n) // 1000000 AS BIGINT) AS available_seconds, CAST(max(w) AS BIGINT) AS waiting_peak,
       CAST(coalesce(sum(n) FILTER (WHERE w > a), 0) // 1000000 AS BIGINT) AS short_seconds
FROM l GROUP BY h
"""


def department_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department's weekly KPIs, computed from tickets and calls."""
    return V.department_scorecard(*_t(spark, tables_dir, "tickets", "ticket_history", "call_sessions", "staff", "org_units"))


_WEEK_END = "CAST(CAST({0} AS DATE) + CAST(7 - dayofweek({0}) AS INTEGER) AS DATE)"

DEPARTMENT_SCORECARD_SQL = f"""
WITH n AS (SELECT ticket_id, max(action_at) AS at FROM ticket_history WHERE status_id = 1 GROUP BY ticket_id),
s AS (SELECT t.*, CASE WHEN is_resolved THEN respond_seconds
                       ELSE CAST(trunc((epoch_us(n.at) - epoch_us(t.created_at)) / 1000000.0) AS BIGINT) END AS respond
      FROM tickets t LEFT JOIN n USING (ticket_id)),
k AS (SELECT {_WEEK_END.format("created_at")} AS report_date, department_id, count(*) AS tickets,
             avg(respond / 60.0) AS respond_min, avg(resolve_seconds / 60.0) AS resolve_min,
             count(*) FILTER (WHERE respond >= 900) AS sla_misses
      FROM s WHERE department_id IS NOT NULL GROUP BY ALL),
c AS (SELECT {_WEEK_END.format("queued_at")} AS report_date, f.department_id,
             avg((epoch_us(bridged_at) - epoch_us(queued_at)) / 1000000.0) AS asa_sec
      FROM call_sessions JOIN staff f USING (login_id) WHERE bridged_at IS NOT NULL AND f.department_id IS NOT NULL GROUP BY ALL)
SELECT report_date, department_id, u.name AS department, coalesce(tickets, 0) AS tickets, respond_min, resolve_min,
       coalesce(sla_misses, 0) AS sla_misses, asa_sec,
       CAST(coalesce(respond_min > 60, false) AS INTEGER) + CAST(coalesce(resolve_min > 60, false) AS INTEGER)
       + CAST(coalesce(sla_misses > 0, false) AS INTEGER) + CAST(coalesce(asa_sec > 30, false) AS INTEGER) AS red_kpis
FROM k FULL JOIN c USING (report_date, department_id)
LEFT JOIN org_units u ON u.unit_id = department_id AND u.unit_type = 'department'
"""


def sla_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week's reported SLA misses were wrong because log rows came late."""
    return V.sla_restatement(*_t(spark, tables_dir, "tickets", "ticket_history", "org_units"))


SLA_RESTATEMENT_SQL = f"""
WITH t AS (SELECT *, {_WEEK_END.format("created_at")} AS report_date FROM tickets),
j AS (SELECT t.ticket_id, t.report_date, t.department_id, t.created_at,
             max(h.action_at) FILTER (WHERE h.status_id = 1 AND h.updated_at < t.report_date) AS reported,
             max(h.action_at) FILTER (WHERE h.status_id = 1) AS restated,
             coalesce(bool_or(h.updated_at >= t.report_date), false) AS late
      FROM t LEFT JOIN ticket_history h ON h.ticket_id = t.ticket_id AND h.action_at < t.report_date GROUP BY ALL)
SELECT j.report_date, j.department_id, u.name AS department, count(*) AS tickets,
       count(*) FILTER (WHERE reported >= created_at + INTERVAL 900 SECOND) AS reported_misses,
       count(*) FILTER (WHERE restated >= created_at + INTERVAL 900 SECOND) AS restated_misses,
       count(*) FILTER (WHERE late) AS late_tickets
FROM j LEFT JOIN org_units u ON u.unit_id = j.department_id AND u.unit_type = 'department' GROUP BY ALL
"""


def source_reference_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows checked, missing and orphaned for every reference between the tables.
    Under ``out_dir``, ``orphans`` lists every orphaned row by its key."""
    base = out_dir or fresh_work_dir(spark, "reference_audit")
    tables = read_tables(spark, tables_dir, *sorted({name for r in V.REFERENCES for name in (r.source, r.target)}))
    values = spark.read.parquet(write_table(V.reference_values(tables), f"{base}/values"))
    orphans = V.reference_rows(tables).join(values.where("orphan").select("source", "column_name", "value"),
                                            ["source", "column_name", "value"], "left_semi")
    write_table(orphans.select("source", "key", "column_name", "value"), f"{base}/orphans")
    return V.reference_audit(values)


def _reference_sql(r: V.Reference) -> str:
    target = {"org_units": f"SELECT unit_id FROM org_units WHERE unit_type = '{r.kind}'",
              "ticket_links": "SELECT ref_id FROM ticket_links WHERE kind = 'case' AND ref_id IS NOT NULL",
              "tickets": "SELECT ticket_id FROM tickets", "accounts": "SELECT account_id FROM accounts",
              "staff": "SELECT login_id FROM staff", "call_sessions": "SELECT call_id FROM call_sessions"}[r.target]
    orphan = f"FILTER (WHERE {r.column} IS NOT NULL AND {r.column} NOT IN ({target}))"
    return (f"SELECT '{r.source}' AS source, '{r.column}' AS column_name, '{r.target}' AS target, count(*) AS checked, "
            f"count(*) - count({r.column}) AS missing, count(*) {orphan} AS orphans, "
            f"count(DISTINCT {r.column}) {orphan} AS orphan_values FROM {r.source}")


SOURCE_REFERENCE_AUDIT_SQL = " UNION ALL ".join(map(_reference_sql, V.REFERENCES))
