"""Slow-call look-backs against a comparison of every call with every event."""

from __future__ import annotations

import datetime as dt
import random

from deskflow.plans import calls as K
from deskflow.sources.tables import SCHEMAS, read_table

NOON = dt.datetime(2024, 4, 1, 12)


def test_counts_match_a_comparison_with_every_event(spark):
    rng = random.Random(4)
    at = lambda: NOON + dt.timedelta(seconds=60 * rng.randint(0, 200))
    calls = []
    for i in range(150):
        queued = at()
        wait = rng.choice([None, 10, 30, 31, 60, 600])
        bridged = None if wait is None else queued + dt.timedelta(seconds=wait)
        calls.append((i, 1, rng.choice([None, 1, 2, 3]), 5, None, "ANSWERED", queued, bridged,
                      queued - dt.timedelta(seconds=rng.randint(0, 30)), None))
    changes = [(i, rng.choice([1, 2, 3]), rng.choice([None, "busy", "available"]), at()) for i in range(300)]
    slow = [c for c in calls if c[7] and (c[7] - c[6]).total_seconds() > 30]
    logged = slow[0][0]
    log = [(1, logged, NOON, "Calling engineer(s): Ann Birch (1)"),
           (2, logged, NOON, "Calling engineer(s): Ann Birch (1)"),
           (3, logged, NOON, "Engineers available: [1] - {Ann Birch (a) (1)} <hr />"),
           (4, logged, NOON, "Engineers available: [0] - {} <hr />")]
    engineers = spark.createDataFrame([(1, "a", "Ann", "x"), (2, "b", "Bo", "x")],
                                      "login_id bigint, username string, user string, department string")
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    review = K.slow_call_review(frame("call_sessions", calls), frame("call_log", log),
                                frame("availability_history", changes), engineers)
    assert "NestedLoop" not in review._jdf.queryExecution().toString()
    got = {r.call_id: r for r in review.collect()}

    half_hour = dt.timedelta(minutes=30)
    assert set(got) == {c[0] for c in slow}
    for c in slow:
        seen = {ch[1:] for ch in changes if ch[1] in (1, 2) and c[6] - half_hour <= ch[3] <= c[7]}
        others = [o for o in calls if o[2] in (1, 2) and o[0] != c[0] and c[6] - half_hour <= o[8] <= c[6]]
        assert (got[c[0]].status_changes, got[c[0]].department_calls) == (len(seen), len(others))
        assert got[c[0]].wait_seconds == (c[7] - c[6]).total_seconds()
    assert (got[logged].engineers_called, got[logged].available_engineers) == (1, 0)
    assert all(r.engineers_called == 0 and r.available_engineers is None for i, r in got.items() if i != logged)


def test_status_changes_match_a_comparison_with_every_change(spark):
    rng = random.Random(7)
    at = lambda: rng.choice([None, *[NOON + dt.timedelta(seconds=30 * rng.randint(0, 400)) for _ in range(9)]])
    # Made-up calls; many are listed more than once, with the same or other times.
    calls = []
    for _ in range(120):
        queued = at()
        wait = rng.choice([None, -3600, 0, 20, 600, 5000])
        bridged = at() if queued is None else None if wait is None else queued + dt.timedelta(seconds=wait)
        calls += [(rng.choice([None, *range(50)]), queued, bridged)] * rng.choice([1, 1, 2])
    changes = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "busy", "available"]), at()) for _ in range(400)]
    people = [(1, "Ann", "x"), (2, "Bo", "x"), (2, "Bo", "w"), (3, None, "x")]
    got = K.status_changes_before_call(
        spark.createDataFrame(calls, "call_id bigint, queued_at timestamp_ntz, bridged_at timestamp_ntz"),
        spark.createDataFrame(changes, "login_id bigint, status string, changed_at timestamp_ntz"),
        spark.createDataFrame(people, "login_id bigint, user string, department string"))

    found = {}
    nulls_first = lambda row: [(v is not None, v or "") for v in row]
    for call_id, queued, bridged in calls:
        for login, status, changed in changes:
            if None not in (queued, bridged, changed) and queued - dt.timedelta(minutes=30) <= changed <= bridged:
                rows = [(user, status, department) for person, user, department in people if person == login]
                if rows:
                    found[call_id, changed] = min([*rows, *filter(None, [found.get((call_id, changed))])], key=nulls_first)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*k, *v) for k, v in found.items()), key=str)
    # Pairs of calls and changes are the result as they are: nothing shuffles them.
    above_join = got._jdf.queryExecution().executedPlan().toString().partition("Join")[0]
    assert "Exchange" not in above_join and "Aggregate" not in above_join


def test_only_the_departments_own_changes_are_shuffled(spark, sf001):
    read = lambda name: read_table(spark, sf001, name)
    changes = read("availability_history")
    kept = K.of_department_engineers(changes, read("staff"), read("org_units"))
    engineers = K.department_engineers(read("staff"), read("org_units"))
    ours = {r.login_id for r in engineers.collect()}
    assert sorted(r.change_id for r in kept.collect()) == sorted(r.change_id for r in changes.collect() if r.login_id in ours)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
