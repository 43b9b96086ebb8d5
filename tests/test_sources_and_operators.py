"""Sources, sinks and operators: round trips, reruns, restarts and
brute-force comparisons on small rows built here (all made up)."""

from __future__ import annotations

import datetime as dt
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from deskflow.operators.joins import range_join
from deskflow.plans import exports as X
from deskflow.plans import history as H
from deskflow.plans.sql_export import export_sql
from deskflow.sources.sheets import sheets_by_name, sheets_by_position
from deskflow.streaming import milestones as M

TS = dt.datetime


def test_sheets_by_name_and_by_position(spark, scratch):
    def save(workbook, sheet, rows, schema):
        spark.createDataFrame(rows, schema).write.option("header", True).csv(f"{scratch}/workbook={workbook}/sheet={sheet}")

    save("a", "Log", [("1", "x")], "ID string, Text string")
    save("b", "Log", [("y", "2", "z")], "note string, id string, extra string")
    save("c", "Log", [("3", "w")], "id string, note string")
    save("c", "Cover", [("nothing",)], "title string")
    by_name = sheets_by_name(spark, scratch, "Log")
    assert sorted(r[0] for r in by_name.select("id").collect()) == ["1", "2", "3"] and "extra" in by_name.columns
    by_position = sheets_by_position(spark, scratch, -1)
    assert by_position.columns == ["id", "note", "column_3"]
    assert sorted(map(str, map(tuple, by_position.collect()))) == [
        "('1', 'x', None)", "('3', 'w', None)", "('y', '2', 'z')"]
    with pytest.raises(ValueError, match="no sheet 'Cover'"):
        sheets_by_name(spark, scratch, "Cover")


def test_read_tables(spark, sf0001):
    from deskflow.sources.tables import read_tables
    tables = read_tables(spark, sf0001, "accounts", "org_units")
    assert tables["accounts"].count() == 300 and "unit_type" in tables["org_units"].columns


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "a int, b string, c string")
    assert X.drop_empty_columns(df).columns == ["a", "c"]


def test_union_by_position_takes_last_header(spark):
    old = spark.createDataFrame([(1, "x")], "ID int, NOTE string")
    new = spark.createDataFrame([(2, "y")], "id int, note string")
    assert [tuple(r) for r in X.union_by_position([old, new]).collect()] == [(1, "x"), (2, "y")]
    assert X.union_by_position([old, new]).columns == ["id", "note"]


def test_snapshot_append_is_load_once(spark, scratch):
    loads = spark.createDataFrame([("apps", dt.date(2024, 1, 7), 1), ("apps", dt.date(2024, 1, 7), 1),
                                   ("apps", dt.date(2024, 1, 14), 2), ("net", dt.date(2024, 1, 7), 3)],
                                  "team string, report_date date, v int")
    path = os.path.join(scratch, "history")
    first = H.append_snapshots(spark, loads.filter("report_date < '2024-01-10'"), path)
    assert first.count() == 2
    again = H.append_snapshots(spark, loads, path)
    assert [tuple(r) for r in again.collect()] == [("apps", dt.date(2024, 1, 14))]
    assert H.append_snapshots(spark, loads, path).count() == 0
    got = sorted(tuple(r) for r in H.read_history(spark, path, ["team", "report_date", "v"]).collect())
    assert got == sorted(tuple(r) for r in loads.collect())


def test_snapshot_restart_after_unrecorded_write(spark, scratch):
    """A run that wrote its partitions but stopped before recording them is
    repeated on restart without duplicating rows."""
    loads = spark.createDataFrame([("apps", dt.date(2024, 1, 7), 1)], "team string, report_date date, v int")
    path = os.path.join(scratch, "history")
    loads.write.partitionBy("team", "report_date").parquet(f"{path}/{H.DATA}")
    H.append_snapshots(spark, loads, path)
    assert H.read_history(spark, path, ["team", "report_date", "v"]).count() == 1


def test_stream_survives_restarts_and_late_rows(spark, scratch):
    rows = []
    for i in range(60):
        t = TS(2024, 1, 1, 8) + dt.timedelta(minutes=7 * i)
        rows.append((i, 100 + i % 5, [1, 6, 2][i % 3], None, None,
                     ["User Ticket Pickup", "Status Change", "Automation Update", None][i % 4],
                     None if i % 11 == 0 else t, t, None))
    random.Random(7).shuffle(rows)
    schema = ("history_id bigint, ticket_id bigint, status_id bigint, queue_id bigint, department_id bigint, "
              "action string, action_at timestamp_ntz, updated_at timestamp_ntz, created_at timestamp_ntz")
    landing, result, checkpoint = (os.path.join(scratch, p) for p in ("landing", "result", "checkpoint"))
    for k, chunk in enumerate((rows[:20], rows[20:45], rows[45:])):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{landing}/part={k}")
        M.start_milestones(spark, landing, result, checkpoint).awaitTermination()
    M.start_milestones(spark, landing, result, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in M.current_milestones(spark, result).collect())
    expected = sorted(tuple(r) for r in M.milestone_aggregate(spark.createDataFrame(rows, schema)).collect())
    assert got == expected


def test_milestones_are_updated_in_place(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame([(i, None, None, None, n) for i, n in rows], M.MILESTONES)

    def folders():
        return {os.path.join(at, name) for at, names, _ in os.walk(scratch) for name in names if name.startswith("bucket=")}

    read = lambda: {r.ticket_id: r.row_count for r in M.current_milestones(spark, scratch).collect()}
    assert read() == {}
    M.update_milestones(batch(*[(i, 1) for i in range(20)]), 0, scratch, buckets=4)
    for n in range(1, 6):
        M.update_milestones(batch((3, 10 * n), (100 + n, 1)), n, scratch)
    assert read() == {**dict.fromkeys(range(20), 1), 3: 50, **{100 + n: 1 for n in range(1, 6)}}
    assert len(folders()) <= 8
    M.update_milestones(batch((3, 999), (7, 999)), 5, scratch)       # replayed
    M.update_milestones(batch(), 6, scratch)                         # nothing changed
    assert read()[3] == 50 and read()[7] == 1

    # A writer stopped before publishing leaves the table as it was.
    publish, M.publish_text = M.publish_text, lambda *_: (_ for _ in ()).throw(OSError("stopped"))
    try:
        with pytest.raises(OSError):
            M.update_milestones(batch((3, 60)), 7, scratch)
    finally:
        M.publish_text = publish
    assert read()[3] == 50
    M.update_milestones(batch((3, 60)), 7, scratch)
    assert read()[3] == 60 and len(read()) == 25


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 120)), min_size=1, max_size=12),
       st.lists(st.integers(-60, 500), min_size=1, max_size=25))
def test_range_join_equals_brute_force(spark, windows, events):
    base = TS(2024, 1, 1)
    anchors = spark.createDataFrame([(i, base + dt.timedelta(minutes=s), base + dt.timedelta(minutes=s + w))
                                     for i, (s, w) in enumerate(windows)] + [(99, base, None)],
                                    "a bigint, lo timestamp_ntz, hi timestamp_ntz")
    evs = spark.createDataFrame([(j, base + dt.timedelta(minutes=m)) for j, m in enumerate(events)],
                                "e bigint, ts timestamp_ntz")
    got = sorted(tuple(r) for r in range_join(anchors, evs, F.col("lo"), F.col("hi"), F.col("ts"),
                                               bucket_seconds=1800).select("a", "e").collect())
    expected = sorted((i, j) for i, (s, w) in enumerate(windows) for j, m in enumerate(events) if s <= m <= s + w)
    assert got == expected


def test_sql_export_binds_parameters(spark, sf0001, scratch):
    out = os.path.join(scratch, "export")
    statement = "SELECT team, count(*) AS n FROM ticket_exports WHERE report_date >= :since GROUP BY team"
    got = export_sql(spark, sf0001, statement, out, {"since": dt.date(2024, 6, 1)})
    expected = spark.read.parquet(f"{sf0001}/ticket_exports.parquet").filter("report_date >= '2024-06-01'") \
        .groupBy("team").count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    assert any(name.endswith(".csv") for name in os.listdir(out))


class _StandInConf:
    def __init__(self, values=None, settable=True):
        self.values = dict(values or {})
        self.settable = settable

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if not self.settable:
            raise RuntimeError(f"cannot modify {key}")
        self.values[key] = value


class _StandInContext:
    def __init__(self, master):
        self.master = master
        self.checkpoint_dir = None

    def getConf(self):
        return _StandInConf()

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = f"{path.rstrip('/')}/application-id"


class _StandInSession:
    """Only the attributes ``checkpoint_root`` reads; made up for the test.
    Like Spark, the session refuses to change ``spark.checkpoint.dir``."""

    def __init__(self, master, checkpoint_dir=None):
        values = {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else {}
        self.conf = _StandInConf(values, settable=False)
        self.sparkContext = _StandInContext(master)


def test_checkpoint_root_requires_a_shared_folder_off_local_mode():
    from deskflow.session import checkpoint_root
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_StandInSession("yarn"))
    session = _StandInSession("yarn", "hdfs://shared/checkpoints/")
    assert checkpoint_root(session) == "hdfs://shared/checkpoints"
    assert session.sparkContext.getCheckpointDir() == "hdfs://shared/checkpoints/application-id"


def test_checkpoint_root_registers_a_local_folder_in_local_mode():
    from deskflow.session import checkpoint_root
    session = _StandInSession("local[2]")
    root = checkpoint_root(session)
    assert "deskflow-checkpoints-" in root and root.endswith("/application-id")
    assert checkpoint_root(session) == root
