"""Hand-made cases of the oversight reports."""

from __future__ import annotations

import datetime as dt

from deskflow.plans import oversight as V
from deskflow.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 4, 7)


def at(hour, minute=0, second=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def frame(spark, table, rows):
    """Rows given as dictionaries; columns left out are missing."""
    names = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table])


def test_episodes_end_after_half_an_hour_of_quiet(spark):
    times = [at(10), at(10, 30), at(11), at(11, 31)]
    links = [dict(link_id=i, ticket_id=5 + i % 2, kind="monitor", host="h", state="CRITICAL" if i else "OK", linked_at=t)
             for i, t in enumerate(times)]
    links += [dict(link_id=9, ticket_id=1, kind="monitor", host="h", state="UNKNOWN", linked_at=at(11, 20)),
              dict(link_id=8, ticket_id=1, kind="monitor", host="g", state="OK", linked_at=at(11, 20))]
    tickets = [dict(ticket_id=5, account_id=1, is_resolved=False, created_at=DAY)]
    got = V.alert_episodes(frame(spark, "ticket_links", links), frame(spark, "tickets", tickets)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("g", at(11, 20), at(11, 20), 1, 0, 1, 0, 0), ("h", at(10), at(11), 3, 2, 2, 1, 1), ("h", at(11, 31), at(11, 31), 1, 1, 1, 0, 0)]


def test_callers_and_engineers_of_an_hour(spark):
    calls = [dict(call_id=1, queued_at=at(9, 59, 50), bridged_at=at(10, 0, 20)),
             dict(call_id=2, queued_at=at(10, 0, 10), ended_at=at(10, 0, 30)), dict(call_id=3, queued_at=at(12))]
    changes = [dict(change_id=1, login_id=1, status="AVAILABLE", changed_at=at(13, 30)),
               dict(change_id=2, login_id=1, status="busy", changed_at=at(14, 10)),
               dict(change_id=3, login_id=2, status="available", changed_at=at(15)),
               dict(change_id=4, login_id=2, status=None, changed_at=at(15)),
               dict(change_id=5, login_id=2, status="available", changed_at=at(16))]
    got = V.hourly_call_cover(frame(spark, "call_sessions", calls), frame(spark, "availability_history", changes)).collect()
    assert sorted(tuple(r) for r in got) == [
        (at(9), 10, 0, 1, 10), (at(10), 40, 0, 2, 30), (at(13), 0, 1800, 0, 0), (at(14), 0, 600, 0, 0)]


def test_late_rows_restate_misses(spark):
    tickets = [dict(ticket_id=i, department_id=1, created_at=at(9), is_resolved=True) for i in (1, 2, 3)]
    log = [dict(ticket_id=1, status_id=1, action_at=at(9, 15), updated_at=at(9, 15)),
           dict(ticket_id=2, status_id=1, action_at=at(9, 1), updated_at=at(9, 1)),
           dict(ticket_id=2, status_id=1, action_at=at(10), updated_at=at(0, day=7)),          # late, and a miss
           dict(ticket_id=3, status_id=1, action_at=at(0, day=7), updated_at=at(0, day=7))]    # of the next week
    units = [dict(unit_id=1, unit_type="department", name="Support")]
    got = V.sla_restatement(frame(spark, "tickets", tickets), frame(spark, "ticket_history", log), frame(spark, "org_units", units))
    assert [tuple(r) for r in got.collect()] == [(dt.date(2024, 4, 14), 1, "Support", 3, 1, 2, 1)]


def test_references_without_a_target(spark):
    tables = {"call_log": frame(spark, "call_log", [dict(log_id=i, call_id=c) for i, c in enumerate([1, 7, 7, 8, None])]),
              "call_sessions": frame(spark, "call_sessions", [dict(call_id=1)])}
    checked = [V.Reference("call_log", "call_id", "call_sessions"), V.Reference("call_sessions", "call_id", "call_sessions")]
    got = V.reference_audit(V.reference_values(tables, checked), checked).collect()
    assert sorted(tuple(r) for r in got) == [("call_log", "call_id", "call_sessions", 5, 1, 3, 2),
                                             ("call_sessions", "call_id", "call_sessions", 1, 0, 0, 0)]
