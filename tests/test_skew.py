"""Hot keys: results stay exact when adaptive execution splits a key that
holds about a third of all rows, and bucketed orderings equal a brute-force
ordering.

All rows here are made up for the tests. The skew thresholds are lowered so
that the split really happens on these small inputs.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskflow.operators.aggregates import one_row_per_key
from deskflow.operators.joins import left_join_split_hot_keys, range_join
from deskflow.plans.availability import status_spans, status_time_by_day

T0 = dt.datetime(2024, 3, 3)

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _collect_with_plan(df) -> tuple[list[tuple], str]:
    """Rows, and the final adaptive plan of the run that produced them."""
    rows = sorted(tuple(r) for r in df.collect())
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_range_join_with_a_hot_bucket(skew_session):
    spark = skew_session
    rng = random.Random(7)
    # A third of the events fall into one 30-minute bucket.
    hot = [T0 + dt.timedelta(minutes=rng.randrange(30), seconds=rng.randrange(60)) for _ in range(1500)]
    cold = [T0 + dt.timedelta(minutes=rng.randrange(30 * 96)) for _ in range(3000)]
    events = [(i, ts) for i, ts in enumerate(hot + cold)]
    anchors = []
    for i in range(400):
        lo = T0 + dt.timedelta(minutes=rng.randrange(-30, 30 * 96))
        anchors.append((i, lo, lo + dt.timedelta(minutes=rng.randrange(0, 45))))
    a = spark.createDataFrame(anchors, "aid int, lo timestamp_ntz, hi timestamp_ntz")
    e = spark.createDataFrame(events, "eid int, ts timestamp_ntz")
    joined = range_join(a, e, F.col("lo"), F.col("hi"), F.col("ts"), bucket_seconds=1800).select("aid", "eid")
    got, plan = _collect_with_plan(joined)
    want = sorted((aid, eid) for aid, lo, hi in anchors for eid, ts in events if lo <= ts <= hi)
    assert got == want
    assert "skew=true" in plan


def test_left_join_with_a_hot_key(skew_session):
    spark = skew_session
    rng = random.Random(11)
    left = [(i, i % 50) for i in range(600)]
    # Key 0 holds about a third of the right side; keys 40-49 have no rows.
    right = [(0, rng.randrange(1000)) for _ in range(1200)]
    right += [(rng.randrange(1, 40), rng.randrange(1000)) for _ in range(2400)]
    l_df = spark.createDataFrame(left, "lid int, k int")
    r_df = spark.createDataFrame(right, "k int, v int")
    joined = left_join_split_hot_keys(l_df, r_df, ["k"]).select("lid", "k", "v")
    got, plan = _collect_with_plan(joined)
    by_key = defaultdict(list)
    for k, v in right:
        by_key[k].append(v)
    want = sorted((lid, k, v) for lid, k in left for v in (by_key[k] or [None]))
    assert got == want
    assert "skew=true" in plan


def test_status_spans_with_a_hot_login(skew_session):
    spark = skew_session
    rng = random.Random(5)
    rows = []
    for cid in range(3000):
        login = 1 if cid % 3 == 0 else rng.randrange(2, 30)
        # Minute resolution gives ties within a login, ordered by change id.
        rows.append((cid, login, rng.choice(["Available", "BUSY", " on phone "]),
                     T0 + dt.timedelta(minutes=rng.randrange(60 * 24 * 3))))
    changes = spark.createDataFrame(rows, "change_id bigint, login_id bigint, status string, changed_at timestamp_ntz")
    got = sorted(tuple(r) for r in status_spans(changes).select("login_id", "status", "start_at", "end_at").collect())
    per_login = defaultdict(list)
    for cid, login, status, ts in rows:
        per_login[login].append((ts, cid, status.strip().lower()))
    want = []
    for login, items in per_login.items():
        items.sort()
        for (ts, _, status), (nxt, _, _) in zip(items, items[1:]):
            want.append((login, status, ts, nxt))
    assert got == sorted(want)


def test_first_row_per_hot_key_is_combined_before_the_shuffle(skew_session):
    spark = skew_session
    rng = random.Random(3)
    # Key 0 holds about a third of the rows; ties on the order column are
    # broken by the remaining columns.
    rows = [(0 if i % 3 == 0 else rng.randrange(1, 40), rng.randrange(20), f"v{rng.randrange(5)}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, rank int, label string").repartition(8)
    first = one_row_per_key(df, ["k"], [F.col("rank")])
    got, plan = _collect_with_plan(first.select("k", "rank", "label"))
    best = {}
    for k, rank, label in rows:
        if k not in best or (rank, label) < best[k]:
            best[k] = (rank, label)
    assert got == sorted((k, rank, label) for k, (rank, label) in best.items())
    assert "partial_min" in plan


_change = st.tuples(
    st.integers(1, 3),                                                   # login
    st.sampled_from(["Available", "busy", " On Phone "]),                # status
    st.one_of(st.integers(0, 4 * 86400), st.sampled_from([86400, 2 * 86400, 3 * 86400])),  # seconds after T0
)


@settings(max_examples=8, deadline=None)
@given(st.lists(_change, min_size=1, max_size=20))
def test_status_time_equals_brute_force(spark, raw):
    changes = [(cid, login, status, T0 + dt.timedelta(seconds=s)) for cid, (login, status, s) in enumerate(raw)]
    df = spark.createDataFrame(changes, "change_id bigint, login_id bigint, status string, changed_at timestamp_ntz")
    staff = spark.createDataFrame([(1, "ann")], "login_id bigint, username string")
    got = sorted(tuple(r) for r in status_time_by_day(df, staff).select(
        "login_id", "date", "status", "seconds", "changes").collect())

    per_login = defaultdict(list)
    for cid, login, status, ts in changes:
        per_login[login].append((ts, cid, status.strip().lower()))
    micros = defaultdict(int)
    starts = defaultdict(int)
    for login, items in per_login.items():
        items.sort()
        for (start, _, status), (end, _, _) in zip(items, items[1:]):
            day = start.date()
            last = (end - dt.timedelta(microseconds=1)).date() if end > start else day
            starts[(login, day, status)] += 1
            while day <= last:
                midnight = dt.datetime.combine(day, dt.time())
                part = min(end, midnight + dt.timedelta(days=1)) - max(start, midnight)
                micros[(login, day, status)] += part // dt.timedelta(microseconds=1)
                starts.setdefault((login, day, status), 0)
                day += dt.timedelta(days=1)
    want = sorted((login, day, status, m / 1_000_000, starts[(login, day, status)])
                  for (login, day, status), m in micros.items())
    assert got == want
