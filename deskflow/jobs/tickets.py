"""Ticket facts from the ticket-system tables, and the weekly ticket log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.joins import left_join_split_hot_keys
from deskflow.plans import tickets as T
from deskflow.plans.backlog import daily_backlog
from deskflow.session import fresh_work_dir
from deskflow.sources.files import read_csv, write_csv
from deskflow.sources.tables import read_table

AS_OF = "2024-04-17"
RANGE_START = "2024-04-01"
RANGE_END = "2024-04-30"
RANGE_EXCLUDED_DEPARTMENTS = ("Billing", "Finance")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def previous_week_tickets(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Tickets created in the last full Sunday-to-Sunday week before ``as_of``."""
    return T.previous_week(_t(spark, tables_dir, "tickets"), as_of).select("ticket_id", "created_at", "is_resolved")


PREVIOUS_WEEK_TICKETS_SQL = """
SELECT ticket_id, created_at, is_resolved FROM tickets
WHERE created_at >= TIMESTAMP '2024-04-07 00:00:00' AND created_at < TIMESTAMP '2024-04-14 00:00:00'
"""


def ticket_type_by_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket classified by its links."""
    return T.ticket_types(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_links"))


TICKET_TYPE_BY_LINKS_SQL = """
WITH r AS (SELECT ticket_id, min(CASE WHEN kind = 'calendar' THEN 0 WHEN kind = 'change' THEN 1
                                      WHEN kind = 'problem' THEN 2 WHEN kind = 'project' THEN 3
                                      WHEN kind = 'monitor' AND state IS NOT NULL AND state <> 'UNKNOWN' THEN 4
                                 END) AS rank
           FROM ticket_links GROUP BY ticket_id)
SELECT t.ticket_id, CASE r.rank WHEN 0 THEN 'calendar' WHEN 1 THEN 'change' WHEN 2 THEN 'problem'
                                WHEN 3 THEN 'project' WHEN 4 THEN 'monitor' ELSE 'incident' END AS ticket_type
FROM tickets t LEFT JOIN r USING (ticket_id)
"""


def ticket_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First pickup, latest 'new', latest resolution and logged creation per ticket."""
    return T.ticket_milestones(_t(spark, tables_dir, "ticket_history"))


TICKET_MILESTONES_SQL = """
SELECT ticket_id,
       min(action_at) FILTER (WHERE action IN ('User Ticket Pickup', 'User Ticket Update', 'Automation Update'))
         AS first_pickup_at,
       max(action_at) FILTER (WHERE status_id = 1) AS last_new_at,
       max(action_at) FILTER (WHERE status_id = 6) AS resolved_at,
       min(created_at) AS logged_created_at
FROM ticket_history GROUP BY ticket_id
"""


def initial_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue of each ticket's earliest history row by action time."""
    return T.initial_queue(_t(spark, tables_dir, "ticket_history"), _t(spark, tables_dir, "org_units"))


INITIAL_QUEUE_SQL = """
WITH ids AS (SELECT DISTINCT ticket_id FROM ticket_history),
f AS (SELECT ticket_id, queue_id, row_number() OVER (PARTITION BY ticket_id
             ORDER BY action_at, queue_id NULLS FIRST) AS rn
      FROM ticket_history WHERE action_at IS NOT NULL)
SELECT ids.ticket_id, f.queue_id AS initial_queue_id, q.name AS initial_queue
FROM ids LEFT JOIN f ON f.ticket_id = ids.ticket_id AND f.rn = 1
LEFT JOIN org_units q ON q.unit_id = f.queue_id AND q.unit_type = 'queue'
"""


def initial_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's earliest non-null department by update time."""
    return T.initial_department(_t(spark, tables_dir, "ticket_history"), _t(spark, tables_dir, "org_units"))


INITIAL_DEPARTMENT_SQL = """
WITH ids AS (SELECT DISTINCT ticket_id FROM ticket_history),
f AS (SELECT ticket_id, department_id, row_number() OVER (PARTITION BY ticket_id
             ORDER BY updated_at, department_id) AS rn
      FROM ticket_history WHERE department_id IS NOT NULL)
SELECT ids.ticket_id, f.department_id, d.name AS department
FROM ids LEFT JOIN f ON f.ticket_id = ids.ticket_id AND f.rn = 1
LEFT JOIN org_units d ON d.unit_id = f.department_id AND d.unit_type = 'department'
"""


def ticket_department_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each department held each ticket and how often it came there."""
    return T.department_time(_t(spark, tables_dir, "ticket_history"), _t(spark, tables_dir, "org_units"))


TICKET_DEPARTMENT_TIME_SQL = """
WITH i AS (SELECT ticket_id, updated_at, min(department_id) AS d FROM ticket_history
           WHERE department_id IS NOT NULL GROUP BY ticket_id, updated_at),
c AS (SELECT *, lag(d) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS before FROM i),
h AS (SELECT ticket_id, d, updated_at AS start_at,
             lead(updated_at) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS end_at
      FROM c WHERE before IS NULL OR before <> d),
z AS (SELECT ticket_id, max(updated_at) AS end_at FROM ticket_history GROUP BY ticket_id)
SELECT h.ticket_id, h.d AS department_id, u.name AS department, count(*) AS holds,
       CAST(sum(epoch_us(coalesce(h.end_at, z.end_at)) - epoch_us(h.start_at)) AS BIGINT) // 1000000 AS held_seconds
FROM h JOIN z USING (ticket_id) LEFT JOIN org_units u ON u.unit_id = h.d AND u.unit_type = 'department'
GROUP BY h.ticket_id, h.d, u.name
"""


def update_handoff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correspondence updates and hand-offs per ticket and linked case."""
    return T.update_handoff_counts(_t(spark, tables_dir, "ticket_links"), _t(spark, tables_dir, "case_transactions"))


UPDATE_HANDOFF_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT ticket_id, ref_id AS case_id FROM ticket_links WHERE kind = 'case' AND ref_id IS NOT NULL),
w AS (SELECT case_id, kind, greatest(coalesce(len(attachments), 0), 1) AS weight
      FROM case_transactions WHERE object_type = 'Ticket'),
c AS (SELECT case_id, sum(weight) FILTER (WHERE kind IN ('Create', 'Correspond')) AS u,
             sum(weight) FILTER (WHERE kind = 'Give') AS h FROM w GROUP BY case_id)
SELECT l.ticket_id, l.case_id, CAST(coalesce(c.u, 0) AS BIGINT) AS update_count,
       CAST(coalesce(c.h, 0) AS BIGINT) AS handoff_count
FROM l LEFT JOIN c USING (case_id)
"""


def automation_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automation runs per ticket and whether it had any."""
    return T.automation_usage(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_links"))


AUTOMATION_USAGE_SQL = """
WITH r AS (SELECT ticket_id, count(*) AS n FROM ticket_links WHERE kind = 'automation' GROUP BY ticket_id)
SELECT t.ticket_id, CAST(coalesce(r.n, 0) AS BIGINT) AS automation_runs, coalesce(r.n, 0) > 0 AS automated
FROM tickets t LEFT JOIN r USING (ticket_id)
"""


def incident_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that hang together through their masters, and each incident's reach."""
    return T.incident_families(_t(spark, tables_dir, "tickets"))


INCIDENT_FAMILIES_SQL = """
WITH RECURSIVE e AS (
    SELECT ticket_id AS a, master_ticket_id AS b FROM tickets WHERE master_ticket_id IS NOT NULL
    UNION SELECT master_ticket_id, ticket_id FROM tickets WHERE master_ticket_id IS NOT NULL),
r(a, b) AS (SELECT a, a FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
f AS (SELECT a AS ticket_id, min(b) AS root FROM r GROUP BY a)
SELECT min(t.ticket_id) AS family_id, count(*) AS tickets, count(*) FILTER (WHERE NOT t.is_resolved) AS open_tickets,
       count(DISTINCT t.account_id) AS accounts, min(t.created_at) AS first_created_at, max(t.created_at) AS last_created_at
FROM tickets t LEFT JOIN f USING (ticket_id) GROUP BY coalesce(f.root, t.ticket_id) HAVING count(*) > 1
"""


def correlated_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation flags per ticket and, for masters, their number of children."""
    return T.correlated_ticket_counts(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_links"))


CORRELATED_TICKET_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT ticket_id FROM ticket_links WHERE kind = 'correlation'),
k AS (SELECT master_ticket_id AS ticket_id, count(*) AS n FROM tickets
      WHERE master_ticket_id IS NOT NULL GROUP BY master_ticket_id)
SELECT t.ticket_id,
       (l.ticket_id IS NOT NULL AND t.master_ticket_id IS NOT NULL) AS is_correlated,
       (l.ticket_id IS NOT NULL AND t.master_ticket_id IS NULL) AS is_master,
       CAST(CASE WHEN l.ticket_id IS NOT NULL AND t.master_ticket_id IS NULL THEN coalesce(k.n, 0) ELSE 0 END
            AS BIGINT) AS correlated_count
FROM tickets t LEFT JOIN l ON l.ticket_id = t.ticket_id LEFT JOIN k ON k.ticket_id = t.ticket_id
"""


def ticket_response_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response minutes, SLA miss flag and shift per ticket."""
    return T.response_sla(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_history"))


TICKET_RESPONSE_SLA_SQL = """
WITH h AS (SELECT ticket_id, max(action_at) FILTER (WHERE status_id = 1) AS last_new_at
           FROM ticket_history GROUP BY ticket_id),
s AS (SELECT t.ticket_id, h.last_new_at,
             CASE WHEN t.is_resolved THEN t.respond_seconds
                  ELSE CAST(trunc((epoch_us(h.last_new_at) - epoch_us(t.created_at)) / 1000000.0) AS BIGINT)
             END AS secs
      FROM tickets t LEFT JOIN h USING (ticket_id))
SELECT ticket_id, secs / 60.0 AS respond_min, coalesce(secs >= 900, false) AS miss_sla,
       CAST(CASE WHEN hour(last_new_at) >= 6 AND hour(last_new_at) < 14 THEN 1 ELSE 2 END AS INTEGER) AS shift_id
FROM s
"""


def ticket_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and client names, priority label and partner flag per ticket."""
    return T.enrichment(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "staff"),
                        _t(spark, tables_dir, "accounts"))


TICKET_ENRICHMENT_SQL = """
SELECT t.ticket_id, s.first_name || ' ' || s.last_name AS owner, a.name AS client, t.creator,
       coalesce('P' || CAST(t.criticality_id AS VARCHAR), 'POther') AS priority,
       coalesce(a.theme_id = 3, false) AS is_partner
FROM tickets t LEFT JOIN staff s ON s.login_id = t.owner_id LEFT JOIN accounts a ON a.account_id = t.account_id
"""


def monitor_alert_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with one row per known-state monitoring alert, or one empty row."""
    return T.monitor_alerts(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_links"))


MONITOR_ALERT_TICKETS_SQL = """
SELECT t.ticket_id, m.host, m.state
FROM tickets t LEFT JOIN (SELECT ticket_id, host, state FROM ticket_links
                          WHERE kind = 'monitor' AND state IS NOT NULL AND state <> 'UNKNOWN') m
  ON m.ticket_id = t.ticket_id
"""


def open_tickets_without_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets that have no correlation link."""
    rows = T.open_without_correlation(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_links"))
    return rows.select("ticket_id", "master_ticket_id", "created_at")


OPEN_TICKETS_WITHOUT_CORRELATION_SQL = """
SELECT ticket_id, master_ticket_id, created_at FROM tickets t
WHERE NOT is_resolved AND NOT EXISTS (SELECT 1 FROM ticket_links l
                                      WHERE l.ticket_id = t.ticket_id AND l.kind = 'correlation')
"""


def ticket_scope_noise_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved tickets left after dropping project queues and bot or missing creators."""
    resolved = _t(spark, tables_dir, "tickets").filter(F.col("is_resolved"))
    return T.without_noise(resolved, _t(spark, tables_dir, "org_units")).select("ticket_id", "queue", "creator")


TICKET_SCOPE_NOISE_FILTER_SQL = """
SELECT t.ticket_id, q.name AS queue, t.creator
FROM tickets t JOIN org_units q ON q.unit_id = t.queue_id AND q.unit_type = 'queue'
WHERE t.is_resolved AND NOT contains(lower(q.name), 'project')
  AND t.creator IS NOT NULL AND t.creator <> 'Calendar Bot'
"""


def resolved_tickets_between(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                             end: str = RANGE_END,
                             excluded_departments: Sequence[str] = RANGE_EXCLUDED_DEPARTMENTS) -> DataFrame:
    """Resolved tickets created in a date range, minus noise and excluded
    departments, with their known-state alert hosts."""
    tickets = T.created_between(_t(spark, tables_dir, "tickets").filter(F.col("is_resolved")), start, end)
    org_units = _t(spark, tables_dir, "org_units")
    kept = T.without_noise(tickets, org_units)
    departments = T.unit_names(org_units, "department", "department_id", "department")
    kept = kept.join(departments, "department_id", "inner").filter(~F.col("department").isin(*excluded_departments))
    alerts = T.alert_rows(_t(spark, tables_dir, "ticket_links"))
    return left_join_split_hot_keys(kept, alerts, ["ticket_id"]).select("ticket_id", "created_at", "department", "host")


RESOLVED_TICKETS_BETWEEN_SQL = """
WITH k AS (SELECT t.ticket_id, t.created_at, d.name AS department
           FROM tickets t JOIN org_units q ON q.unit_id = t.queue_id AND q.unit_type = 'queue'
           JOIN org_units d ON d.unit_id = t.department_id AND d.unit_type = 'department'
           WHERE t.is_resolved AND t.created_at BETWEEN TIMESTAMP '2024-04-01 00:00:00'
                                                    AND TIMESTAMP '2024-04-30 00:00:00'
             AND NOT contains(lower(q.name), 'project') AND t.creator IS NOT NULL
             AND t.creator <> 'Calendar Bot' AND d.name NOT IN ('Billing', 'Finance'))
SELECT k.ticket_id, k.created_at, k.department, m.host
FROM k LEFT JOIN (SELECT ticket_id, host FROM ticket_links
                  WHERE kind = 'monitor' AND state IS NOT NULL AND state <> 'UNKNOWN') m
  ON m.ticket_id = k.ticket_id
"""


def _log_tables(spark: SparkSession, tables_dir: str) -> T.LogTables:
    return T.LogTables(
        tickets=_t(spark, tables_dir, "tickets"), history=_t(spark, tables_dir, "ticket_history"),
        links=_t(spark, tables_dir, "ticket_links"), transactions=_t(spark, tables_dir, "case_transactions"),
        accounts=_t(spark, tables_dir, "accounts"), staff=_t(spark, tables_dir, "staff"),
        org_units=_t(spark, tables_dir, "org_units"))


def ticket_log_weekly(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                      excluded_departments: Sequence[str] = T.DEFAULT_EXCLUDED_DEPARTMENTS) -> DataFrame:
    """The 25-column weekly ticket log of the last full week before ``as_of``."""
    return T.ticket_log(_log_tables(spark, tables_dir), T.LogOptions(as_of, excluded_departments))


def export_ticket_log_csv(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Write the weekly ticket log as a CSV export and read the export back."""
    path = out_dir or fresh_work_dir(spark, "ticket_log_csv")
    log = T.log_for_export(ticket_log_weekly(spark, tables_dir, as_of))
    write_csv(log, path)
    return read_csv(spark, path)


TICKET_LOG_WEEKLY_SQL = """
WITH q AS (SELECT unit_id, name FROM org_units WHERE unit_type = 'queue'),
d AS (SELECT unit_id, name FROM org_units WHERE unit_type = 'department'),
corr AS (SELECT DISTINCT ticket_id FROM ticket_links WHERE kind = 'correlation'),
base AS (
  SELECT t.*, q.name AS queue FROM tickets t JOIN q ON q.unit_id = t.queue_id
  WHERE t.created_at >= TIMESTAMP '2024-04-07 00:00:00' AND t.created_at < TIMESTAMP '2024-04-14 00:00:00'
    AND NOT contains(lower(q.name), 'project')
    AND ((NOT t.is_resolved AND t.ticket_id NOT IN (SELECT ticket_id FROM corr))
         OR (t.is_resolved AND t.creator IS NOT NULL AND t.creator <> 'Calendar Bot'))),
ty AS (SELECT ticket_id,
              min(CASE WHEN kind = 'calendar' THEN 0 WHEN kind = 'change' THEN 1 WHEN kind = 'problem' THEN 2
                       WHEN kind = 'monitor' AND state IS NOT NULL AND state <> 'UNKNOWN' THEN 4 END) AS rank,
              count(*) FILTER (WHERE kind = 'automation') AS runs
       FROM ticket_links GROUP BY ticket_id),
h AS (SELECT ticket_id, max(action_at) FILTER (WHERE status_id = 1) AS last_new_at FROM ticket_history
      GROUP BY ticket_id),
iq AS (SELECT ticket_id, queue_id FROM (
         SELECT ticket_id, queue_id, row_number() OVER (PARTITION BY ticket_id
                ORDER BY action_at, queue_id NULLS FIRST) AS rn
         FROM ticket_history WHERE action_at IS NOT NULL) WHERE rn = 1),
idp AS (SELECT ticket_id, department_id FROM (
          SELECT ticket_id, department_id, row_number() OVER (PARTITION BY ticket_id
                 ORDER BY updated_at, department_id) AS rn
          FROM ticket_history WHERE department_id IS NOT NULL) WHERE rn = 1),
kids AS (SELECT master_ticket_id, is_resolved, count(*) AS n FROM tickets
         WHERE master_ticket_id IS NOT NULL GROUP BY master_ticket_id, is_resolved),
cl AS (SELECT DISTINCT ticket_id, ref_id AS case_id FROM ticket_links WHERE kind = 'case' AND ref_id IS NOT NULL),
hosts AS (SELECT DISTINCT ticket_id, host FROM ticket_links
          WHERE kind = 'monitor' AND state IS NOT NULL AND state <> 'UNKNOWN'),
tx AS (SELECT case_id,
              sum(greatest(coalesce(len(attachments), 0), 1)) FILTER (WHERE kind IN ('Create', 'Correspond')) AS u,
              sum(greatest(coalesce(len(attachments), 0), 1)) FILTER (WHERE kind = 'Give') AS g
       FROM case_transactions WHERE object_type = 'Ticket' GROUP BY case_id),
rows AS (
  SELECT b.*, a.name AS client, a.theme_id, cl.case_id, hosts.host, ty.rank, ty.runs, h.last_new_at,
         (b.ticket_id IN (SELECT ticket_id FROM corr)) AS linked,
         s.first_name || ' ' || s.last_name AS owner, s.department_id AS owner_department_id,
         iqn.name AS initial_queue, idn.name AS initial_department, kids.n AS children, tx.u, tx.g,
         CASE WHEN b.is_resolved THEN b.respond_seconds
              ELSE CAST(trunc((epoch_us(h.last_new_at) - epoch_us(b.created_at)) / 1000000.0) AS BIGINT) END AS secs
  FROM base b
  JOIN cl ON cl.ticket_id = b.ticket_id
  JOIN accounts a ON a.account_id = b.account_id
  LEFT JOIN hosts ON hosts.ticket_id = b.ticket_id
  LEFT JOIN ty ON ty.ticket_id = b.ticket_id
  LEFT JOIN h ON h.ticket_id = b.ticket_id
  LEFT JOIN iq ON iq.ticket_id = b.ticket_id
  LEFT JOIN q iqn ON iqn.unit_id = iq.queue_id
  LEFT JOIN idp ON idp.ticket_id = b.ticket_id
  LEFT JOIN d idn ON idn.unit_id = idp.department_id
  LEFT JOIN staff s ON s.login_id = b.owner_id
  LEFT JOIN kids ON kids.master_ticket_id = b.ticket_id AND kids.is_resolved = b.is_resolved
  LEFT JOIN tx ON tx.case_id = cl.case_id)
SELECT r.client,
       CASE r.rank WHEN 0 THEN 'calendar' WHEN 1 THEN 'change' WHEN 2 THEN 'problem' WHEN 4 THEN 'monitor'
            ELSE 'incident' END AS ticket_type,
       r.case_id, r.ticket_id, r.master_ticket_id, coalesce(r.runs, 0) > 0 AS automation,
       (r.linked AND r.master_ticket_id IS NOT NULL) AS is_correlated,
       (r.linked AND r.master_ticket_id IS NULL) AS is_master,
       CAST(CASE WHEN r.linked AND r.master_ticket_id IS NULL THEN coalesce(r.children, 0) ELSE 0 END AS BIGINT)
         AS correlated_count,
       CAST(coalesce(r.u, 0) AS BIGINT) AS update_count, CAST(coalesce(r.g, 0) AS BIGINT) AS handoff_count,
       r.owner, r.creator, coalesce('P' || CAST(r.criticality_id AS VARCHAR), 'POther') AS priority, r.subject,
       r.initial_department, pd.name AS pickup_department, r.created_at, r.queue, r.initial_queue,
       r.secs / 60.0 AS respond_min, r.resolve_seconds / 60.0 AS resolve_min,
       coalesce(r.secs >= 900, false) AS miss_sla,
       CAST(CASE WHEN hour(r.last_new_at) >= 6 AND hour(r.last_new_at) < 14 THEN 1 ELSE 2 END AS INTEGER)
         AS shift_id,
       coalesce(r.theme_id = 3, false) AS is_partner
FROM rows r
LEFT JOIN d pd ON pd.unit_id = CASE WHEN r.is_resolved THEN r.department_id ELSE r.owner_department_id END
WHERE (CASE r.rank WHEN 0 THEN 'calendar' WHEN 1 THEN 'change' WHEN 2 THEN 'problem' WHEN 4 THEN 'monitor'
            ELSE 'incident' END) IN ('monitor', 'change', 'incident')
  AND r.initial_department NOT IN ('Research', 'Quality Assurance', 'Human Resources', 'Finance', 'Legal',
       'Marketing', 'Executive', 'Procurement', 'Facilities', 'Training', 'Account Management', 'Billing',
       'Project Office')
"""


def ticket_log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly ticket logs of every week that has tickets, built in one job,
    each row tagged with its ``week_start``."""
    tables = _log_tables(spark, tables_dir)
    first, last = tables.tickets.agg(F.min("created_at"), F.max("created_at")).first()
    first, last = first or dt.datetime(1970, 1, 4), last or dt.datetime(1970, 1, 4)
    as_of = last.date() + dt.timedelta(days=7)
    weeks = (T.previous_week_bounds(as_of)[1] - T.previous_week_bounds(first.date() + dt.timedelta(days=7))[0]).days // 7
    return T.ticket_log(tables, T.LogOptions(as_of, weeks=weeks, by_week=True))


TICKET_LOG_BACKFILL_SQL = (
    "SELECT CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER) AS week_start, * FROM ("
    + TICKET_LOG_WEEKLY_SQL.replace("t.created_at >= TIMESTAMP '2024-04-07 00:00:00'", "t.created_at IS NOT NULL")
    .replace("AND t.created_at < TIMESTAMP '2024-04-14 00:00:00'", "") + ")")


def ticket_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets created, resolved and open at each day's end, per department."""
    return daily_backlog(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "org_units"))


TICKET_BACKLOG_DAILY_SQL = """
WITH t AS (SELECT department_id, CAST(created_at AS DATE) AS cday,
                  is_resolved AND resolve_seconds IS NULL AS unknown,
                  CASE WHEN is_resolved AND resolve_seconds IS NOT NULL
                       THEN CAST(greatest(created_at, created_at + to_seconds(resolve_seconds)) AS DATE) END AS rday
           FROM tickets),
d AS (SELECT department_id, cday AS date, 1 AS created, 0 AS resolved, CAST(unknown AS INTEGER) AS unknown FROM t
      UNION ALL
      SELECT department_id, rday, 0, 1, 0 FROM t WHERE rday IS NOT NULL),
daily AS (SELECT department_id, date, sum(created) AS created, sum(resolved) AS resolved, sum(unknown) AS unknown
          FROM d GROUP BY department_id, date),
spine AS (SELECT f.department_id, CAST(g.date AS DATE) AS date
          FROM (SELECT department_id, min(date) AS first_day FROM daily GROUP BY department_id) f,
               (SELECT max(date) AS last_day FROM daily) l,
               generate_series(f.first_day, l.last_day, INTERVAL 1 DAY) AS g(date)),
days AS (SELECT s.department_id, s.date, CAST(coalesce(d.created, 0) AS BIGINT) AS created,
                CAST(coalesce(d.resolved, 0) AS BIGINT) AS resolved,
                CAST(coalesce(d.unknown, 0) AS BIGINT) AS resolved_unknown_time
         FROM spine s LEFT JOIN daily d ON d.department_id IS NOT DISTINCT FROM s.department_id AND d.date = s.date)
SELECT days.department_id, o.name AS department, days.date, created, resolved, resolved_unknown_time,
       CAST(sum(created - resolved - resolved_unknown_time) OVER (PARTITION BY days.department_id ORDER BY days.date)
            AS BIGINT) AS open_at_end
FROM days LEFT JOIN org_units o ON o.unit_id = days.department_id AND o.unit_type = 'department'
"""
