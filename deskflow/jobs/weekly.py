"""Weekly team reports from the exported ticket-log sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.aggregates import set_overlaps
from deskflow.plans import reports as R
from deskflow.sources.exports import as_date, typed, weekly_log
from deskflow.sources.tables import read_table

TEAM = "apps"
REPORT_DATE = "2024-04-14"
KEY_CLIENT_PATTERN = "Key Holdings"
SCORECARD_PATTERNS = ("Key Holdings", "Orbis", "Nimbla", "Quarto", "Velt", "Sundry", "Zzz")
SEGMENT_RULES = {"key": "Key Holdings", "regional": "Orbis|Nimbla|Key", "companies": "Ltd|GmbH"}


def _log(spark: SparkSession, tables_dir: str, team: str, report_date: str) -> DataFrame:
    return weekly_log(read_table(spark, tables_dir, "ticket_exports"), team, report_date)


# SQL pieces shared by the statements below (DuckDB dialect).
_WEEK = "team = 'apps' AND report_date = DATE '2024-04-14'"
_CREATED_TS = (
    "CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(created_at, '%m/%d/%Y %H:%M') END"
)
_BOT = "regexp_matches(owner, 'auto|prod')"


def volume_by_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                     report_date: str = REPORT_DATE) -> DataFrame:
    """Tickets per client, largest first, with share of the week's total."""
    return R.volume_by_client(_log(spark, tables_dir, team, report_date))


VOLUME_BY_CLIENT_SQL = f"""
WITH c AS (SELECT client, count(*) AS tickets FROM ticket_exports
           WHERE {_WEEK} AND client IS NOT NULL GROUP BY client)
SELECT client, CAST(tickets AS BIGINT) AS tickets,
       tickets::DOUBLE / sum(tickets) OVER () AS share,
       CAST(row_number() OVER (ORDER BY tickets DESC, client) AS INTEGER) AS position
FROM c
"""


def volume_by_shift(spark: SparkSession, tables_dir: str, team: str = TEAM,
                    report_date: str = REPORT_DATE) -> DataFrame:
    """Tickets with a client per shift, with the week's total."""
    return R.volume_by_shift(_log(spark, tables_dir, team, report_date))


VOLUME_BY_SHIFT_SQL = f"""
WITH c AS (SELECT shift_id, count(client) AS tickets FROM ticket_exports
           WHERE {_WEEK} AND shift_id IS NOT NULL GROUP BY shift_id)
SELECT shift_id, CAST(tickets AS BIGINT) AS tickets, CAST(sum(tickets) OVER () AS BIGINT) AS total FROM c
"""


def _clients_sql(condition: str) -> str:
    return f"""
WITH c AS (SELECT client, count(*) AS tickets FROM ticket_exports
           WHERE {_WEEK} AND client IS NOT NULL AND {condition} GROUP BY client)
SELECT client, CAST(tickets AS BIGINT) AS tickets, CAST(sum(tickets) OVER () AS BIGINT) AS total FROM c
"""


def automated_by_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                        report_date: str = REPORT_DATE) -> DataFrame:
    """Tickets with automation per client."""
    return R.automated_by_client(_log(spark, tables_dir, team, report_date))


AUTOMATED_BY_CLIENT_SQL = _clients_sql("automation = 'Yes'")


def unautomated_by_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                          report_date: str = REPORT_DATE) -> DataFrame:
    """Tickets without automation per client."""
    return R.unautomated_by_client(_log(spark, tables_dir, team, report_date))


UNAUTOMATED_BY_CLIENT_SQL = _clients_sql("automation = 'No'")


def automation_coverage(spark: SparkSession, tables_dir: str, team: str = TEAM,
                        report_date: str = REPORT_DATE) -> DataFrame:
    """Tickets with automation present and missing."""
    return R.automation_coverage(_log(spark, tables_dir, team, report_date))


AUTOMATION_COVERAGE_SQL = f"""
SELECT CASE automation WHEN 'Yes' THEN 'present' ELSE 'missing' END AS label,
       CAST(count(*) AS BIGINT) AS tickets
FROM ticket_exports WHERE {_WEEK} AND client IS NOT NULL AND automation IN ('Yes', 'No')
GROUP BY 1
"""


def automated_misses_by_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                               report_date: str = REPORT_DATE) -> DataFrame:
    """SLA misses on tickets that had automation, per client."""
    return R.automated_misses_by_client(_log(spark, tables_dir, team, report_date))


AUTOMATED_MISSES_BY_CLIENT_SQL = _clients_sql("miss_sla = 'Yes' AND automation = 'Yes'")


def misses_by_shift(spark: SparkSession, tables_dir: str, team: str = TEAM,
                    report_date: str = REPORT_DATE) -> DataFrame:
    """SLA misses per shift with the total."""
    return R.misses_by_shift(_log(spark, tables_dir, team, report_date))


MISSES_BY_SHIFT_SQL = f"""
WITH c AS (SELECT shift_id, count(*) AS tickets FROM ticket_exports
           WHERE {_WEEK} AND miss_sla = 'Yes' AND shift_id IS NOT NULL GROUP BY shift_id)
SELECT shift_id, CAST(tickets AS BIGINT) AS tickets, CAST(sum(tickets) OVER () AS BIGINT) AS total FROM c
"""


def misses_by_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                     report_date: str = REPORT_DATE) -> DataFrame:
    """SLA misses per client."""
    return R.misses_by_client(_log(spark, tables_dir, team, report_date))


MISSES_BY_CLIENT_SQL = _clients_sql("miss_sla = 'Yes'")


def sla_outcome_by_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                          report_date: str = REPORT_DATE) -> DataFrame:
    """SLA met and missed counts per client."""
    return R.sla_outcome_by_client(_log(spark, tables_dir, team, report_date))


def sla_outcome_by_priority(spark: SparkSession, tables_dir: str, team: str = TEAM,
                            report_date: str = REPORT_DATE) -> DataFrame:
    """Tickets, SLA met and missed counts and the missed share per priority."""
    return R.sla_outcome_by_priority(_log(spark, tables_dir, team, report_date))


SLA_OUTCOME_BY_PRIORITY_SQL = f"""
SELECT priority, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE miss_sla = 'No') AS BIGINT) AS met,
       CAST(count(*) FILTER (WHERE miss_sla = 'Yes') AS BIGINT) AS missed,
       (count(*) FILTER (WHERE miss_sla = 'Yes'))::DOUBLE / count(*) AS missed_share
FROM ticket_exports WHERE {_WEEK} GROUP BY priority
"""


SLA_OUTCOME_BY_CLIENT_SQL = f"""
WITH c AS (SELECT client, count(*) FILTER (WHERE miss_sla = 'No') AS met,
                  count(*) FILTER (WHERE miss_sla = 'Yes') AS missed
           FROM ticket_exports WHERE {_WEEK} AND client IS NOT NULL GROUP BY client)
SELECT client, CAST(met AS BIGINT) AS met, CAST(missed AS BIGINT) AS missed,
       CAST(sum(met + missed) OVER () AS BIGINT) AS total FROM c
"""


def missed_sla_summary(spark: SparkSession, tables_dir: str, team: str = TEAM,
                       report_date: str = REPORT_DATE) -> DataFrame:
    """Number of SLA misses and the sorted distinct clients among them."""
    return R.missed_sla_summary(_log(spark, tables_dir, team, report_date))


MISSED_SLA_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS misses,
       coalesce(list_sort(list_distinct(list(client))), []::VARCHAR[]) AS clients
FROM ticket_exports WHERE {_WEEK} AND miss_sla = 'Yes'
"""


def miss_automation_overlap(spark: SparkSession, tables_dir: str, team: str = TEAM,
                            report_date: str = REPORT_DATE) -> DataFrame:
    """Rows that missed the SLA, had automation, and both."""
    return R.miss_automation_overlap(_log(spark, tables_dir, team, report_date))


MISS_AUTOMATION_OVERLAP_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE miss_sla = 'Yes') AS BIGINT) AS missed,
       CAST(count(*) FILTER (WHERE automation = 'Yes') AS BIGINT) AS automated,
       CAST(count(*) FILTER (WHERE miss_sla = 'Yes' AND automation = 'Yes') AS BIGINT) AS both
FROM ticket_exports WHERE {_WEEK}
"""


def report_date_span(spark: SparkSession, tables_dir: str, team: str = TEAM,
                     report_date: str = REPORT_DATE) -> DataFrame:
    """First and last ticket date of the week's log."""
    return R.report_date_span(_log(spark, tables_dir, team, report_date))


REPORT_DATE_SPAN_SQL = f"""
SELECT min(CAST(({_CREATED_TS}) AS DATE)) AS first_date, max(CAST(({_CREATED_TS}) AS DATE)) AS last_date
FROM ticket_exports WHERE {_WEEK}
"""


def daily_misses_by_owner_kind(spark: SparkSession, tables_dir: str, team: str = TEAM,
                               report_date: str = REPORT_DATE) -> DataFrame:
    """Per day: all tickets and SLA misses owned by engineers and by bots."""
    return R.daily_misses_by_owner_kind(_log(spark, tables_dir, team, report_date))


DAILY_MISSES_BY_OWNER_KIND_SQL = f"""
WITH t AS (SELECT CAST(({_CREATED_TS}) AS DATE) AS date, owner, miss_sla = 'Yes' AS missed
           FROM ticket_exports WHERE {_WEEK}),
c AS (SELECT date, count(*) AS tickets,
             count(*) FILTER (WHERE missed AND owner IS NOT NULL AND NOT {_BOT}) AS engineer_misses,
             count(*) FILTER (WHERE missed AND owner IS NOT NULL AND {_BOT}) AS bot_misses
      FROM t WHERE date IS NOT NULL GROUP BY date)
SELECT date, CAST(tickets AS BIGINT) AS tickets, CAST(engineer_misses AS BIGINT) AS engineer_misses,
       CAST(bot_misses AS BIGINT) AS bot_misses FROM c WHERE engineer_misses + bot_misses > 0
"""


def daily_volume_by_owner_kind(spark: SparkSession, tables_dir: str, team: str = TEAM,
                               report_date: str = REPORT_DATE) -> DataFrame:
    """Per day: all tickets and tickets owned by engineers and by bots."""
    return R.daily_volume_by_owner_kind(_log(spark, tables_dir, team, report_date))


DAILY_VOLUME_BY_OWNER_KIND_SQL = f"""
WITH t AS (SELECT CAST(({_CREATED_TS}) AS DATE) AS date, owner FROM ticket_exports WHERE {_WEEK}),
c AS (SELECT date, count(*) AS tickets,
             count(*) FILTER (WHERE owner IS NOT NULL AND NOT {_BOT}) AS engineer,
             count(*) FILTER (WHERE owner IS NOT NULL AND {_BOT}) AS bot
      FROM t WHERE date IS NOT NULL GROUP BY date)
SELECT date, CAST(tickets AS BIGINT) AS tickets, CAST(engineer AS BIGINT) AS engineer,
       CAST(bot AS BIGINT) AS bot FROM c WHERE engineer + bot > 0
"""


def daily_volume_by_shift(spark: SparkSession, tables_dir: str, team: str = TEAM,
                          report_date: str = REPORT_DATE) -> DataFrame:
    """Per day: all tickets and tickets per shift 1, 2 and 3."""
    return R.daily_volume_by_shift(_log(spark, tables_dir, team, report_date))


DAILY_VOLUME_BY_SHIFT_SQL = f"""
WITH t AS (SELECT CAST(({_CREATED_TS}) AS DATE) AS date, shift_id FROM ticket_exports WHERE {_WEEK})
SELECT date, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE shift_id = 1) AS BIGINT) AS shift_1,
       CAST(count(*) FILTER (WHERE shift_id = 2) AS BIGINT) AS shift_2,
       CAST(count(*) FILTER (WHERE shift_id >= 3) AS BIGINT) AS shift_3
FROM t WHERE date IS NOT NULL GROUP BY date
"""


def engineer_workload(spark: SparkSession, tables_dir: str, team: str = TEAM,
                      report_date: str = REPORT_DATE, client_pattern: str = KEY_CLIENT_PATTERN) -> DataFrame:
    """Key-client tickets per engineer and weekday, with totals."""
    return R.engineer_workload(_log(spark, tables_dir, team, report_date), client_pattern)


_WORKLOAD_ROWS = f"""
SELECT coalesce(owner, 'No Owner') AS owner, dayname({_CREATED_TS}) AS day
FROM ticket_exports
WHERE {_WEEK} AND contains(client, 'Key Holdings') AND ({_CREATED_TS}) IS NOT NULL
  AND (owner IS NULL OR NOT {_BOT})
"""

ENGINEER_WORKLOAD_SQL = f"""
WITH t AS ({_WORKLOAD_ROWS}),
c AS (SELECT owner,
             count(*) FILTER (WHERE day = 'Sunday') AS sunday,
             count(*) FILTER (WHERE day = 'Monday') AS monday,
             count(*) FILTER (WHERE day = 'Tuesday') AS tuesday,
             count(*) FILTER (WHERE day = 'Wednesday') AS wednesday,
             count(*) FILTER (WHERE day = 'Thursday') AS thursday,
             count(*) FILTER (WHERE day = 'Friday') AS friday,
             count(*) FILTER (WHERE day = 'Saturday') AS saturday,
             count(*) AS total
      FROM t GROUP BY owner)
SELECT owner, CAST(sunday AS BIGINT) AS sunday, CAST(monday AS BIGINT) AS monday,
       CAST(tuesday AS BIGINT) AS tuesday, CAST(wednesday AS BIGINT) AS wednesday,
       CAST(thursday AS BIGINT) AS thursday, CAST(friday AS BIGINT) AS friday,
       CAST(saturday AS BIGINT) AS saturday, CAST(total AS BIGINT) AS total FROM c
"""


def workload_bands(spark: SparkSession, tables_dir: str, team: str = TEAM,
                   report_date: str = REPORT_DATE, client_pattern: str = KEY_CLIENT_PATTERN) -> DataFrame:
    """Colour band of each engineer's daily key-client ticket count."""
    return R.workload_bands(R.engineer_workload(_log(spark, tables_dir, team, report_date), client_pattern))


WORKLOAD_BANDS_SQL = f"""
WITH t AS ({_WORKLOAD_ROWS}),
o AS (SELECT DISTINCT owner FROM t),
d AS (SELECT unnest(['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']) AS day),
c AS (SELECT owner, day, count(*) AS n FROM t GROUP BY owner, day),
g AS (SELECT o.owner, d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS tickets
      FROM o CROSS JOIN d LEFT JOIN c ON c.owner = o.owner AND c.day = d.day)
SELECT owner, day, tickets,
       CASE WHEN tickets <= 20 THEN 'green' WHEN tickets <= 40 THEN 'yellow'
            WHEN tickets <= 60 THEN 'orange' ELSE 'red' END AS band
FROM g
"""


def engineer_misses_by_day_client(spark: SparkSession, tables_dir: str, team: str = TEAM,
                                  report_date: str = REPORT_DATE) -> DataFrame:
    """SLA misses not owned by bots, per day and client."""
    return R.engineer_misses_by_day_client(_log(spark, tables_dir, team, report_date))


ENGINEER_MISSES_BY_DAY_CLIENT_SQL = f"""
WITH t AS (SELECT CAST(({_CREATED_TS}) AS DATE) AS date, client FROM ticket_exports
           WHERE {_WEEK} AND miss_sla = 'Yes' AND (owner IS NULL OR NOT {_BOT}))
SELECT date, client, CAST(count(*) AS BIGINT) AS misses FROM t
WHERE date IS NOT NULL AND client IS NOT NULL GROUP BY date, client
"""


def client_scorecard(spark: SparkSession, tables_dir: str, report_date: str = REPORT_DATE,
                     patterns: tuple[str, ...] = SCORECARD_PATTERNS) -> DataFrame:
    """Per client prefix: mean respond and resolve minutes and SLA misses, both teams."""
    exports = read_table(spark, tables_dir, "ticket_exports").filter(
        F.col("report_date") == F.lit(as_date(report_date)))
    return R.client_scorecard(exports, patterns)


_NUM_OR_ZERO = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                "THEN CAST({c} AS DOUBLE) ELSE 0.0 END")

CLIENT_SCORECARD_SQL = f"""
WITH p AS (SELECT unnest(['Key Holdings', 'Orbis', 'Nimbla', 'Quarto', 'Velt', 'Sundry', 'Zzz']) AS pattern),
r AS (SELECT client, {_NUM_OR_ZERO.format(c='respond_min')} AS respond,
             {_NUM_OR_ZERO.format(c='resolve_min')} AS resolve, miss_sla = 'Yes' AS missed
      FROM ticket_exports WHERE report_date = DATE '2024-04-14')
SELECT p.pattern, avg(r.respond) AS respond_mean, avg(r.resolve) AS resolve_mean,
       CAST(count(*) FILTER (WHERE r.missed) AS BIGINT) AS sla_misses
FROM p LEFT JOIN r ON starts_with(r.client, p.pattern)
GROUP BY p.pattern
"""


def segment_clients(spark: SparkSession, tables_dir: str, team: str = TEAM,
                    report_date: str = REPORT_DATE, rules: dict[str, str] | None = None) -> DataFrame:
    """Each row of the week's log under every client segment its client matches."""
    log = _log(spark, tables_dir, team, report_date)
    tagged = R.segment_clients(log, rules or SEGMENT_RULES)
    return tagged.select("export_file", "row_no", "ticket_id", "client", "segment")


SEGMENT_CLIENTS_SQL = f"""
WITH r AS (SELECT * FROM (VALUES ('key', 'Key Holdings'), ('regional', 'Orbis|Nimbla|Key'),
                                 ('companies', 'Ltd|GmbH')) v(segment, pattern))
SELECT e.export_file, e.row_no, e.ticket_id, e.client, r.segment
FROM ticket_exports e JOIN r ON regexp_matches(e.client, r.pattern)
WHERE e.{_WEEK.replace(' AND ', ' AND e.')}
"""


def sla_outcome_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA met and missed counts per team, report week and client over every
    loaded week, with each team-week's total, in one job."""
    log = typed(read_table(spark, tables_dir, "ticket_exports"))
    return R.sla_outcome_by_client(log, by=("team", "report_date"))


SLA_OUTCOME_HISTORY_SQL = """
WITH c AS (SELECT team, report_date, client, count(*) FILTER (WHERE miss_sla = 'No') AS met,
                  count(*) FILTER (WHERE miss_sla = 'Yes') AS missed
           FROM ticket_exports WHERE client IS NOT NULL GROUP BY team, report_date, client)
SELECT team, report_date, client, CAST(met AS BIGINT) AS met, CAST(missed AS BIGINT) AS missed,
       CAST(sum(met + missed) OVER (PARTITION BY team, report_date) AS BIGINT) AS total FROM c
"""


OUTCOME_FLAGS = ("automation", "is_correlated", "is_master", "is_partner", "miss_sla")


def row_set_overlaps(spark: SparkSession, tables_dir: str, prefixes: tuple[str, ...] = SCORECARD_PATTERNS,
                     flags: tuple[str, ...] = OUTCOME_FLAGS) -> DataFrame:
    """How client groups (by name prefix) and outcomes overlap in the exported log, for every pair."""
    sets = {p: F.col("client").startswith(p) for p in prefixes} | {f: F.col(f) == F.lit("Yes") for f in flags}
    return set_overlaps(read_table(spark, tables_dir, "ticket_exports"), sets)


_SET_ROWS = " UNION ALL ".join(
    [f"SELECT '{p}' AS name, rowid FROM e WHERE starts_with(client, '{p}')" for p in SCORECARD_PATTERNS]
    + [f"SELECT '{f}', rowid FROM e WHERE {f} = 'Yes'" for f in OUTCOME_FLAGS])

ROW_SET_OVERLAPS_SQL = f"""
WITH e AS MATERIALIZED (SELECT *, row_number() OVER () AS rowid FROM ticket_exports), s AS MATERIALIZED ({_SET_ROWS}),
names AS (SELECT unnest({[*SCORECARD_PATTERNS, *OUTCOME_FLAGS]}) AS name),
n AS (SELECT names.name, count(s.rowid) AS n FROM names LEFT JOIN s USING (name) GROUP BY names.name),
b AS (SELECT a.name AS l, b.name AS r, count(*) AS n FROM s a JOIN s b ON a.rowid = b.rowid AND a.name < b.name GROUP BY ALL)
SELECT l.name AS left_set, r.name AS right_set, l.n AS left_rows, r.n AS right_rows, coalesce(b.n, 0) AS both_rows
FROM n l JOIN n r ON l.name < r.name LEFT JOIN b ON b.l = l.name AND b.r = r.name
"""
