"""Slow-call investigation jobs over the telephony tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import calls as K
from deskflow.plans.availability import status_time_by_day
from deskflow.sources.tables import read_table

DEPARTMENT_PREFIX = K.DEPARTMENT_PREFIX
LOOKBACK_MINUTES = K.LOOKBACK_MINUTES


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _engineers(spark: SparkSession, tables_dir: str, department_prefix: str) -> DataFrame:
    return K.department_engineers(_t(spark, tables_dir, "staff"), _t(spark, tables_dir, "org_units"),
                                  department_prefix)


def call_status_changes(spark: SparkSession, tables_dir: str, department_prefix: str = DEPARTMENT_PREFIX,
                        minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """For every bridged call, the department's status changes from the
    look-back start until bridging."""
    changes = K.of_department_engineers(_t(spark, tables_dir, "availability_history"), _t(spark, tables_dir, "staff"),
                                        _t(spark, tables_dir, "org_units"), department_prefix)
    return K.status_changes_before_call(_t(spark, tables_dir, "call_sessions"), changes,
                                        _engineers(spark, tables_dir, department_prefix), minutes)


# SQL pieces shared by the statements below (DuckDB dialect).
_ENGINEERS = """
SELECT s.login_id, s.username, s.first_name || ' ' || s.last_name AS "user", d.name AS department
FROM staff s JOIN org_units d ON d.unit_id = s.department_id AND d.unit_type = 'department'
WHERE starts_with(lower(d.name), 'applications') AND s.availability_id IS NOT NULL AND s.shift_id IN (1, 2, 3)
"""

CALL_STATUS_CHANGES_SQL = f"""
WITH e AS ({_ENGINEERS}),
p AS (SELECT c.call_id, a.changed_at, e."user", a.status, e.department
      FROM call_sessions c
      JOIN availability_history a
        ON a.changed_at >= c.queued_at - INTERVAL 30 MINUTE AND a.changed_at <= c.bridged_at
      JOIN e ON e.login_id = a.login_id
      WHERE c.bridged_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY call_id, changed_at
                ORDER BY "user" NULLS FIRST, status NULLS FIRST, department NULLS FIRST) AS rn FROM p)
SELECT call_id, changed_at, "user", status, department FROM r WHERE rn = 1
"""


def calls_before_call(spark: SparkSession, tables_dir: str, department_prefix: str = DEPARTMENT_PREFIX,
                      minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """For every call, the department's calls that started in the look-back
    window up to its queueing."""
    return K.calls_before_call(_t(spark, tables_dir, "call_sessions"),
                               _engineers(spark, tables_dir, department_prefix), minutes)


CALLS_BEFORE_CALL_SQL = f"""
WITH e AS ({_ENGINEERS})
SELECT a.call_id, o.call_id AS other_call_id, e.username, o.started_at, o.ended_at, a.queued_at AS anchor_queued_at
FROM call_sessions a
JOIN call_sessions o ON o.started_at >= a.queued_at - INTERVAL 30 MINUTE AND o.started_at <= a.queued_at
JOIN e ON e.login_id = o.login_id
"""


def call_dispatch_history(spark: SparkSession, tables_dir: str,
                          department_prefix: str = DEPARTMENT_PREFIX) -> DataFrame:
    """Distinct dispatcher lines of every call answered by the department."""
    return K.call_dispatch_history(_t(spark, tables_dir, "call_sessions"), _t(spark, tables_dir, "call_log"),
                                   _t(spark, tables_dir, "availability_history"),
                                   _engineers(spark, tables_dir, department_prefix))


CALL_DISPATCH_HISTORY_SQL = f"""
WITH e AS ({_ENGINEERS})
SELECT l.call_id, l.text, min(l.event_at) AS first_event_at, e.username, c.account_id, c.caller_number,
       c.login_id, c.status, c.queued_at
FROM call_log l JOIN call_sessions c ON c.call_id = l.call_id JOIN e ON e.login_id = c.login_id
WHERE c.login_id IN (SELECT login_id FROM availability_history)
  AND (contains(lower(l.text), 'calling') OR starts_with(lower(l.text), 'engineers'))
GROUP BY l.call_id, l.text, e.username, c.account_id, c.caller_number, c.login_id, c.status, c.queued_at
"""


def engineers_called(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Called names of every dispatcher line that calls engineers."""
    return K.engineers_called(_t(spark, tables_dir, "call_log"))


_AFTER = r"regexp_extract(text, '(?s)^.*Calling engineer\(s\):(.*)$', 1)"
_CALLED = (r"CASE WHEN regexp_matches(" + _AFTER + r", '(?s)^(.*)\s\(.*\).*$') "
           r"THEN regexp_extract(" + _AFTER + r", '(?s)^(.*)\s\(.*\).*$', 1) END")
_IS_CALLED = r"regexp_matches(text, '(?s)Calling engineer\(s\):.*\s\(.*\)')"

ENGINEERS_CALLED_SQL = f"""
SELECT log_id, call_id, event_at, {_CALLED} AS called FROM call_log WHERE {_IS_CALLED}
"""


def dispatch_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted name lists of every dispatcher roster line."""
    return K.dispatch_rosters(_t(spark, tables_dir, "call_log"))


def _names(section_pattern: str) -> str:
    return (f"list_sort(regexp_extract_all(regexp_extract(text, '{section_pattern}', 1), "
            r"'[A-Za-z]+\s[A-Za-z]+'))")


_AVAILABLE = _names(r"Engineers available: \[[^\]]*\] - \{([^}]*)\}")
_BUSY = _names(r"Busy/On Phone \(PBX\) \[[^\]]*\] \{([^}]*)\}")
_IGNORED = _names(r"(?s)Ignored UNALLOCATED numbers: \[[^\]]*\] (.*?)(?:<hr />|$)")
_CONTACTED = _names(r"Currently contacted \[[^\]]*\] \{([^}]*)\}")

DISPATCH_ROSTERS_SQL = f"""
SELECT log_id, call_id, event_at, {_AVAILABLE} AS available, {_BUSY} AS busy, {_IGNORED} AS ignored,
       {_CONTACTED} AS contacted
FROM call_log WHERE starts_with(text, 'Engineers available:')
"""


def dispatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call, four aligned rows of the newest called names and rosters."""
    return K.dispatch_summary(_t(spark, tables_dir, "call_log"))


DISPATCH_SUMMARY_SQL = f"""
WITH d AS (SELECT call_id, text, min(event_at) AS event_at FROM call_log GROUP BY call_id, text),
c AS (SELECT call_id, {_CALLED} AS called,
             row_number() OVER (PARTITION BY call_id ORDER BY event_at DESC, text) AS slot
      FROM d WHERE {_IS_CALLED}),
r AS (SELECT call_id, {_AVAILABLE} AS available, {_BUSY} AS busy, {_IGNORED} AS ignored,
             row_number() OVER (PARTITION BY call_id ORDER BY event_at DESC, text) AS slot
      FROM d WHERE starts_with(text, 'Engineers available:')),
ids AS (SELECT call_id FROM c UNION SELECT call_id FROM r),
s AS (SELECT call_id, unnest([1, 2, 3, 4]) AS slot FROM ids)
SELECT s.call_id, CAST(s.slot AS INTEGER) AS slot, c.called, r.available, r.busy, r.ignored
FROM s LEFT JOIN c ON c.call_id = s.call_id AND c.slot = s.slot
LEFT JOIN r ON r.call_id = s.call_id AND r.slot = s.slot
"""


def call_answer_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average speed of answer per hotline, with call outcomes."""
    return K.answer_speed(_t(spark, tables_dir, "call_sessions"))


CALL_ANSWER_SPEED_SQL = """
WITH c AS (SELECT CAST(queued_at AS DATE) AS date, hotline_id, upper(status) AS s,
                  CASE WHEN upper(status) = 'ANSWERED' AND bridged_at IS NOT NULL
                       THEN CAST(trunc((epoch_us(bridged_at) - epoch_us(queued_at)) / 1000000.0) AS BIGINT) END AS wait
           FROM call_sessions)
SELECT date, hotline_id, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE s = 'ANSWERED') AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE s = 'ABANDONED') AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE s = 'VOICEMAIL') AS BIGINT) AS voicemail,
       avg(wait) AS asa_sec, CAST(max(wait) AS BIGINT) AS longest_wait_sec,
       CAST(count(*) FILTER (WHERE wait > 30) AS BIGINT) AS slow_answers
FROM c GROUP BY date, hotline_id
"""


def answer_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer speed and call outcomes per weekday, queueing hour and hotline."""
    return K.answer_speed_by_hour(_t(spark, tables_dir, "call_sessions"))


ANSWER_SPEED_BY_HOUR_SQL = """
WITH c AS (SELECT CAST(dayofweek(queued_at) + 1 AS INTEGER) AS day_no, dayname(queued_at) AS weekday,
                  CAST(hour(queued_at) AS INTEGER) AS hour, hotline_id, upper(status) AS s,
                  CASE WHEN upper(status) = 'ANSWERED' AND bridged_at IS NOT NULL
                       THEN CAST(trunc((epoch_us(bridged_at) - epoch_us(queued_at)) / 1000000.0) AS BIGINT) END AS wait
           FROM call_sessions)
SELECT day_no, weekday, hour, hotline_id, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE s = 'ANSWERED') AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE s = 'ABANDONED') AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE s = 'VOICEMAIL') AS BIGINT) AS voicemail,
       avg(wait) AS asa_sec, CAST(max(wait) AS BIGINT) AS longest_wait_sec,
       CAST(count(*) FILTER (WHERE wait > 30) AS BIGINT) AS slow_answers
FROM c GROUP BY day_no, weekday, hour, hotline_id
"""


def engineer_call_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, answered calls and talk time per engineer and day."""
    return K.engineer_call_load(_t(spark, tables_dir, "call_sessions"), _t(spark, tables_dir, "staff"))


ENGINEER_CALL_LOAD_SQL = """
WITH c AS (SELECT CAST(queued_at AS DATE) AS date, login_id, upper(status) = 'ANSWERED' AS answered,
                  CASE WHEN upper(status) = 'ANSWERED'
                       THEN CAST(trunc((epoch_us(ended_at) - epoch_us(bridged_at)) / 1000000.0) AS BIGINT) END AS talk
           FROM call_sessions WHERE login_id IS NOT NULL),
l AS (SELECT date, login_id, CAST(count(*) AS BIGINT) AS calls,
             CAST(count(*) FILTER (WHERE answered) AS BIGINT) AS answered,
             CAST(sum(talk) AS BIGINT) AS talk_sec, avg(talk) AS avg_talk_sec,
             CAST(max(talk) AS BIGINT) AS longest_talk_sec
      FROM c GROUP BY date, login_id)
SELECT l.date, l.login_id, s.username, s.first_name || ' ' || s.last_name AS "user", l.calls, l.answered,
       l.talk_sec, l.avg_talk_sec, l.longest_talk_sec
FROM l LEFT JOIN staff s ON s.login_id = l.login_id
"""


def engineer_status_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each engineer spent in each availability status per day."""
    return status_time_by_day(_t(spark, tables_dir, "availability_history"), _t(spark, tables_dir, "staff"))


ENGINEER_STATUS_TIME_SQL = """
WITH s AS (SELECT login_id, lower(trim(status)) AS status, changed_at AS start_at,
                  lead(changed_at) OVER (PARTITION BY login_id ORDER BY changed_at, change_id) AS end_at
           FROM availability_history),
k AS (SELECT * FROM s WHERE end_at IS NOT NULL),
d AS (SELECT login_id, status, start_at, end_at, CAST(g.day AS DATE) AS date
      FROM k, generate_series(CAST(CAST(start_at AS DATE) AS TIMESTAMP),
                              CAST(CASE WHEN end_at > start_at THEN CAST(end_at - INTERVAL 1 MICROSECOND AS DATE)
                                        ELSE CAST(start_at AS DATE) END AS TIMESTAMP),
                              INTERVAL 1 DAY) AS g(day)),
p AS (SELECT login_id, date, status,
             sum(epoch_us(least(end_at, CAST(date AS TIMESTAMP) + INTERVAL 1 DAY))
                 - epoch_us(greatest(start_at, CAST(date AS TIMESTAMP)))) AS micros,
             CAST(count(*) FILTER (WHERE CAST(start_at AS DATE) = date) AS BIGINT) AS changes
      FROM d GROUP BY login_id, date, status)
SELECT p.login_id, st.username, p.date, p.status, p.micros / 1000000.0 AS seconds, p.changes
FROM p LEFT JOIN staff st ON st.login_id = p.login_id
"""


def slow_call_review(spark: SparkSession, tables_dir: str, department_prefix: str = DEPARTMENT_PREFIX,
                     minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Every slowly answered call with what the department was doing and whom the dispatcher tried."""
    return K.slow_call_review(_t(spark, tables_dir, "call_sessions"), _t(spark, tables_dir, "call_log"),
                              _t(spark, tables_dir, "availability_history"),
                              _engineers(spark, tables_dir, department_prefix), minutes=minutes)


SLOW_CALL_REVIEW_SQL = f"""
WITH e AS ({_ENGINEERS}),
s AS (SELECT * FROM call_sessions WHERE bridged_at > queued_at + INTERVAL 30 SECOND),
a AS (SELECT DISTINCT login_id, status, changed_at FROM availability_history WHERE login_id IN (SELECT login_id FROM e)),
n AS (SELECT s.call_id, count(*) AS n FROM s JOIN a ON a.changed_at BETWEEN s.queued_at - INTERVAL 30 MINUTE AND s.bridged_at
      GROUP BY s.call_id),
o AS (SELECT s.call_id, count(*) AS n FROM s JOIN call_sessions c
        ON c.started_at BETWEEN s.queued_at - INTERVAL 30 MINUTE AND s.queued_at AND c.call_id <> s.call_id
      WHERE c.login_id IN (SELECT login_id FROM e) GROUP BY s.call_id),
c AS (SELECT call_id, count(DISTINCT {_CALLED}) AS n FROM call_log WHERE {_IS_CALLED} GROUP BY call_id),
r AS (SELECT call_id, len({_AVAILABLE}) AS n, row_number() OVER (PARTITION BY call_id ORDER BY event_at DESC, log_id DESC) AS rn
      FROM call_log WHERE starts_with(text, 'Engineers available:'))
SELECT s.call_id, s.hotline_id, s.account_id, s.queued_at,
       (epoch_us(s.bridged_at) - epoch_us(s.queued_at)) // 1000000 AS wait_seconds,
       coalesce(n.n, 0) AS status_changes, coalesce(o.n, 0) AS department_calls, coalesce(c.n, 0) AS engineers_called,
       r.n AS available_engineers
FROM s LEFT JOIN n USING (call_id) LEFT JOIN o USING (call_id) LEFT JOIN c USING (call_id)
LEFT JOIN r ON r.call_id = s.call_id AND r.rn = 1
"""
