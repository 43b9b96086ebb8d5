"""Load-once history tables for weekly snapshots.

A snapshot history is a Parquet table partitioned by ``team`` and
``report_date`` plus a ledger: an empty file for each committed load. Appending
takes a team's lock, so that one writer at a time works on it, and then:

1. keeps only the incoming loads whose date isn't in the team's ledger;
2. writes those loads into the team's own folder, replacing only their own
   partitions, so a retry rewrites them instead of adding copies;
3. creates the loads' ledger files, each in one atomic step.

A rerun skips every committed load; a run stopped between steps 2 and 3
rewrites the same partitions on restart and then commits them, so the history
never holds a load twice. Teams share no file that is written, so they can load
at the same time. Rows need a team and a report date.
"""

from __future__ import annotations

import contextlib
import threading
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.aggregates import literal_rows
from deskflow.sources.files import partitioned_writer
from deskflow.sources.paths import create_exclusive, list_ages, list_names, path_exists, remove_path, renew

KEYS = ("team", "report_date")
LEDGER = "_loads"
DATA = "data"
# A writer renews its lock this often. A lock that wasn't renewed for the longer
# time belongs to a writer that was stopped.
RENEW_SECONDS, STALE_SECONDS = 60, 1800


def _committed_dates(spark: SparkSession, history_path: str, team: str) -> list[str]:
    return list_names(spark, f"{history_path}/{LEDGER}/{quote(team, safe='')}")


def committed_loads(spark: SparkSession, history_path: str) -> DataFrame:
    """The ``(team, report_date)`` pairs already in the history: one row per
    weekly load of a team."""
    teams = map(unquote, list_names(spark, f"{history_path}/{LEDGER}"))
    return _keys_table(spark, [(team, day) for team in teams for day in _committed_dates(spark, history_path, team)])


def read_history(spark: SparkSession, history_path: str, columns: Sequence[str]) -> DataFrame:
    """The committed history rows (partitions of committed loads only)."""
    data = f"{history_path}/{DATA}"
    if not path_exists(spark, data):
        return _keys_table(spark, []).select(*[F.lit(None).alias(c) if c not in KEYS else F.col(c)
                                               for c in columns])
    rows = spark.read.parquet(data).withColumns({"team": F.col("team").cast("string"),
                                                 "report_date": F.col("report_date").cast("date")})
    return rows.join(committed_loads(spark, history_path), list(KEYS), "left_semi").select(*columns)


class TeamLock:
    """A lock file that is renewed for as long as its writer lives."""

    def __init__(self, spark: SparkSession, history_path: str, team: str):
        self._spark, self._folder, self._prefix = spark, history_path, f"_lock_{quote(team, safe='')}."
        ages = self._ages()
        self._number = max(ages, default=0) + 1
        self._path = f"{history_path}/{self._prefix}{self._number}"
        # Only one writer can create the file with the next number.
        if min(ages.values(), default=STALE_SECONDS) < STALE_SECONDS or not create_exclusive(spark, self._path):
            raise RuntimeError(f"another writer holds the history lock of team {team!r}")
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)
        self._renewer.start()

    def _ages(self) -> dict[int, float]:
        return {int(name.removeprefix(self._prefix)): age for name, age in list_ages(self._spark, self._folder).items()
                if name.startswith(self._prefix)}

    def _renew(self) -> None:
        while not self._released.wait(RENEW_SECONDS):
            renew(self._spark, self._path)

    def check(self) -> None:
        """Fail if another writer has taken over, as after a long standstill."""
        if max(self._ages(), default=0) != self._number:
            raise RuntimeError("another writer has taken over the history lock")

    def release(self) -> None:
        self._released.set()
        self._renewer.join()
        remove_path(self._spark, self._path)


@contextlib.contextmanager
def team_lock(spark: SparkSession, history_path: str, team: str) -> Iterator[TeamLock]:
    """Hold a team's lock; a lock left by a stopped writer is passed over once it is stale."""
    lock = TeamLock(spark, history_path, team)
    try:
        yield lock
    finally:
        lock.release()


def append_snapshots(spark: SparkSession, loads: DataFrame, history_path: str) -> DataFrame:
    """Append every load of ``loads`` whose ``(team, report_date)`` is new.

    ``loads`` holds rows of any number of loads, each stamped with ``team``
    and ``report_date``; repeated rows inside a load are kept. Returns the
    keys appended by this call.
    """
    staged = f"{history_path}/_staged/{uuid.uuid4().hex[:12]}"
    loads.write.parquet(staged)
    rows = spark.read.schema(loads.schema).parquet(staged)
    # One row per load of this call: bounded by the number of weekly loads.
    arrived = [tuple(r) for r in rows.select(*KEYS).distinct().collect()]
    if any(None in key for key in arrived):
        raise ValueError("every row of a load needs a team and a report date")
    appended = []
    for team in sorted({team for team, _ in arrived}):
        with team_lock(spark, history_path, team) as lock:
            known = set(_committed_dates(spark, history_path, team))
            new = sorted(day for owner, day in arrived if owner == team and day.isoformat() not in known)
            if not new:
                continue
            own = rows.where((F.col("team") == F.lit(team)) & F.col("report_date").isin(new)).drop("team")
            (partitioned_writer(own, ["report_date"]).mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .parquet(f"{history_path}/{DATA}/team={quote(team, safe='')}"))
            lock.check()
            for day in new:
                create_exclusive(spark, f"{history_path}/{LEDGER}/{quote(team, safe='')}/{day.isoformat()}")
            appended += [(team, day) for day in new]
    remove_path(spark, staged)
    return _keys_table(spark, appended)


def _keys_table(spark: SparkSession, keys: list[tuple]) -> DataFrame:
    """``(team, report_date)`` rows from a short list of load keys."""
    if not keys:
        return spark.range(0).select(F.lit(None).cast("string").alias("team"),
                                     F.lit(None).cast("date").alias("report_date"))
    return literal_rows(spark, keys, list(KEYS)).withColumn("report_date", F.col("report_date").cast("date"))
