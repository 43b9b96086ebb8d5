"""Weekly loads from several writers, repeated, stopped and at once."""

from __future__ import annotations

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from deskflow.jobs import history as jobs
from deskflow.plans import history as H
from deskflow.sources.files import write_table

COLUMNS = ["team", "report_date", "v"]


def _loads(spark, team, weeks, rows=3):
    days = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(weeks)]
    return spark.createDataFrame([(team, day, v) for day in days for v in range(rows)], "team string, report_date date, v int")


def test_two_teams_load_at_once(spark, scratch):
    teams = ["apps", "net/work 7%"]
    with ThreadPoolExecutor(2) as pool:
        found = list(pool.map(lambda team: H.append_snapshots(spark, _loads(spark, team, 4), scratch).count(), teams))
    assert found == [4, 4]
    rows = H.read_history(spark, scratch, COLUMNS).collect()
    assert sorted(map(tuple, rows)) == sorted(tuple(r) for t in teams for r in _loads(spark, t, 4).collect())
    assert H.append_snapshots(spark, _loads(spark, teams[1], 5), scratch).count() == 1


def test_one_writer_per_team(spark, scratch, monkeypatch):
    monkeypatch.setattr(H, "RENEW_SECONDS", 0.2)
    monkeypatch.setattr(H, "STALE_SECONDS", 3)
    with H.team_lock(spark, scratch, "apps"):
        time.sleep(4)                       # slow, but alive: the lock stays fresh
        with pytest.raises(RuntimeError, match="another writer"):
            H.append_snapshots(spark, _loads(spark, "apps", 1), scratch)
        assert H.append_snapshots(spark, _loads(spark, "network", 1), scratch).count() == 1
    assert H.append_snapshots(spark, _loads(spark, "apps", 1), scratch).count() == 1


def test_lock_of_a_killed_writer_is_passed_over(spark, scratch, monkeypatch):
    lock = H.TeamLock(spark, scratch, "apps")
    lock._released.set()                    # killed: nobody renews or removes the file
    with pytest.raises(RuntimeError, match="another writer"):
        H.append_snapshots(spark, _loads(spark, "apps", 1), scratch)
    monkeypatch.setattr(H, "STALE_SECONDS", 0)
    with H.team_lock(spark, scratch, "apps"):
        with pytest.raises(RuntimeError, match="taken over"):
            lock.check()                    # should it wake up again, it commits nothing
    assert H.append_snapshots(spark, _loads(spark, "apps", 1), scratch).count() == 1


def test_reloads_and_reruns_add_nothing(spark, sf0001, scratch):
    first = jobs.append_ticket_snapshot(spark, sf0001, scratch).count()
    assert jobs.append_ticket_snapshot(spark, sf0001, scratch).count() == first
    assert first == spark.read.parquet(f"{sf0001}/ticket_exports.parquet").count()


def test_files_per_partition_follow_its_size(spark, scratch):
    rows = spark.range(0, 40_000, 1, 16).selectExpr("id", "if(id % 8 < 6, 0, id % 8) AS day", "uuid() AS text")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "300k")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    try:
        write_table(rows, f"{scratch}/t", partition_by=["day"])
    finally:
        spark.conf.unset(size)
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = {day: sum(name.endswith(".parquet") for name in os.listdir(f"{scratch}/t/day={day}")) for day in (0, 6, 7)}
    assert files[0] > 1 and files[6] <= 2 and files[7] <= 2 and sum(files.values()) < 16
    assert spark.read.parquet(f"{scratch}/t").count() == 40_000
