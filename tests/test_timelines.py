"""Neighbours, running totals and components against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from deskflow.operators.components import components
from deskflow.operators.timelines import running_totals, with_neighbours
from deskflow.plans import tickets as T

START = dt.datetime(2024, 4, 1)


def _rows(seed: int, count: int):
    """Rows of a few keys, one of which holds half of them, over three days."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        key = 1 if rng.random() < 0.5 else rng.randint(2, 6)
        rows.append((key, START + dt.timedelta(seconds=rng.randint(0, 3 * 86400)), i, rng.choice([None, 1, 2, 3])))
    return rows


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_neighbours_match_a_walk_over_sorted_rows(spark, bucket):
    rows = _rows(1, 400)
    got = with_neighbours(spark.createDataFrame(rows, "k int, at timestamp_ntz, id int, v int"), ["k"], ["at", "id"],
                          {"v_before": "v"}, {"at_after": "at", "v_after": "v"}, bucket)
    expected = set()
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3])
        for before, row, after in zip([None, *own], own, [*own[1:], None]):
            expected.add((*row, before and before[3], after and after[1], after and after[3]))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(rows) and set(found) == expected


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_include_ties_and_earlier_buckets(spark, keys):
    rows = [*_rows(2, 300), (1, START, 900, 5), (1, START, 901, None)]
    got = running_totals(spark.createDataFrame(rows, "k int, at timestamp_ntz, id int, v int"), keys, ["at"], {"total": "v"})
    for row in got.collect():
        same = [r for r in rows if r[1] <= row.at and (not keys or r[0] == row.k)]
        assert row.total == sum(r[3] or 0 for r in same)
    assert got.count() == len(rows)


def _union_find(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        if a is not None and b is not None:
            high, low = max(find(a), find(b)), min(find(a), find(b))
            root[high] = low
    return {x: find(x) for x in root if find(x) != x}


@pytest.mark.parametrize("links", [
    [],
    [(1, 1), (None, 2), (3, None)],
    [(i + 1, i) for i in range(200)],                               # one long chain
    [(10, 11), (11, 12), (12, 10), (13, 12), (5, 13)],              # a circle with a tail
    [(i, 5000) for i in range(1, 3000)] + [(5000, 7000), (9, 8)],   # a node with nearly all links
    [(random.Random(i).randint(0, 300), random.Random(-i - 1).randint(0, 300)) for i in range(250)],
])
def test_components_match_union_find(spark, links):
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in got} == _union_find(links)
    assert len(got) == len({r.node for r in got})


TICKETS = "ticket_id bigint, master_ticket_id bigint, account_id bigint, is_resolved boolean, created_at timestamp_ntz"


def test_families_join_through_absent_masters_and_circles(spark):
    day = [START + dt.timedelta(days=i) for i in range(10)]
    rows = [(2, 1, 7, True, day[3]), (1, None, 7, False, day[4]), (3, 1, None, True, day[5]), (4, 3, 8, True, day[1]),
            (5, None, 9, True, day[0]),                                           # alone
            (6, 99, 1, False, day[0]), (7, 99, 1, False, day[2]),                 # their master isn't in the table
            (8, 9, 1, True, day[0]), (9, 8, 2, True, day[0]), (10, 10, 3, True, day[0])]
    got = {r.family_id: tuple(r)[1:] for r in T.incident_families(spark.createDataFrame(rows, TICKETS)).collect()}
    assert got == {1: (4, 1, 2, day[1], day[5]), 6: (2, 2, 1, day[0], day[2]), 8: (2, 0, 2, day[0], day[0])}


HISTORY = "ticket_id bigint, department_id bigint, updated_at timestamp_ntz"
UNITS = "unit_id bigint, unit_type string, name string"


def test_department_time_of_hand_made_tickets(spark):
    at = lambda h, m=0: START + dt.timedelta(hours=h, minutes=m)
    rows = [(1, 3, at(10)), (1, 5, at(11)), (1, 3, at(12)), (1, None, at(12, 30)),
            (1, 3, at(10)), (1, 5, at(11)),                       # repeated rows
            (2, 5, at(1)), (2, 3, at(1)), (2, 9, at(50)),         # a tie takes the smaller department
            (3, None, at(5))]
    got = T.department_time(spark.createDataFrame(rows, HISTORY),
                            spark.createDataFrame([(3, "department", "Third"), (5, "queue", "Fifth")], UNITS))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 3, "Third", 2, 5400), (1, 5, None, 1, 3600), (2, 3, "Third", 1, 49 * 3600), (2, 9, None, 1, 0)]


def test_department_time_matches_a_walk_over_each_ticket(spark):
    rows = [(k, v, at) for k, at, _, v in _rows(3, 600)]
    expected = {}
    for ticket in {r[0] for r in rows}:
        logged = {}
        for _, department, at in (r for r in rows if r[0] == ticket and r[1] is not None):
            logged[at] = min(department, logged.get(at, department))
        end, before = max(r[2] for r in rows if r[0] == ticket), None
        instants = sorted(logged)
        for at, until in zip(instants, [*instants[1:], end]):
            holds, held = expected.get((ticket, logged[at]), (0, dt.timedelta()))
            expected[ticket, logged[at]] = (holds + (logged[at] != before), held + (until - at))
            before = logged[at]
    got = T.department_time(spark.createDataFrame(rows, HISTORY), spark.createDataFrame([], UNITS)).collect()
    assert {(r.ticket_id, r.department_id): (r.holds, dt.timedelta(seconds=r.held_seconds)) for r in got} == expected
