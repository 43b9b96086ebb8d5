"""The daily backlog equals a day-by-day count over the same tickets.

All tickets here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from deskflow.plans.backlog import daily_backlog

T0 = dt.datetime(2024, 3, 3)

_ticket = st.tuples(
    st.sampled_from([None, 1, 2]),                  # department
    st.integers(0, 6 * 24),                         # created, hours after T0
    st.booleans(),                                  # resolved
    st.one_of(st.none(), st.integers(0, 4 * 86400)),  # resolve seconds
)


def _brute_force(tickets):
    events = []
    for dept, created, resolved, secs in tickets:
        if resolved and secs is not None:
            events.append((dept, created.date(), (created + dt.timedelta(seconds=secs)).date()))
        else:
            events.append((dept, created.date(), None))
    last = max(max(c, r or c) for _, c, r in events)
    rows = []
    for dept in {d for d, _, _ in events}:
        mine = [(c, r, t) for (d, c, r), t in zip(events, tickets) if d == dept]
        day = min(c for c, _, _ in mine)
        while day <= last:
            created = sum(c == day for c, _, _ in mine)
            resolved = sum(r == day for _, r, _ in mine)
            unknown = sum(c == day and t[2] and t[3] is None for c, _, t in mine)
            open_ = sum(c <= day and (r is None or r > day) and not (t[2] and t[3] is None) for c, r, t in mine)
            rows.append((dept, day, created, resolved, unknown, open_))
            day += dt.timedelta(days=1)
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


@settings(max_examples=8, deadline=None)
@given(st.lists(_ticket, min_size=1, max_size=15))
def test_backlog_equals_day_by_day_count(spark, raw):
    tickets = [(dept, T0 + dt.timedelta(hours=h), resolved, secs) for dept, h, resolved, secs in raw]
    df = spark.createDataFrame(
        [(i, *t) for i, t in enumerate(tickets)],
        "ticket_id bigint, department_id bigint, created_at timestamp_ntz, is_resolved boolean, "
        "resolve_seconds bigint")
    units = spark.createDataFrame([(1, "department", "One")], "unit_id bigint, unit_type string, name string")
    got = sorted((tuple(r) for r in daily_backlog(df, units).select(
        "department_id", "date", "created", "resolved", "resolved_unknown_time", "open_at_end").collect()),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == _brute_force(tickets)
