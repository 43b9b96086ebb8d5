"""Time engineers spend in each availability status.

A status lasts from its change until the same login's next change (by time,
then change id); the time after a login's last change has no known end and
is not counted. A stretch that crosses midnight is split at midnight, so each
day gets the part that fell on it. Statuses are compared trimmed and in lower
case (``Available`` and ``available`` are one status).

Finding a change's successor is an ordering per login, and one login may
hold a large share of all changes. The ordering is therefore done within
(login, hour) buckets; the last change of a bucket takes as its end the first
change of the login's next bucket that has changes, read from a
per-bucket aggregate whose size follows the time span, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def status_spans(availability: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row per change with a known end: ``login_id, status, start_at,
    end_at`` (``end_at`` is the login's next change)."""
    changes = availability.select(
        "login_id", "change_id", F.lower(F.trim(F.col("status"))).alias("status"),
        F.col("changed_at").alias("start_at"), F.date_trunc(bucket, F.col("changed_at")).alias(_BUCKET))
    in_bucket = Window.partitionBy("login_id", _BUCKET).orderBy("start_at", "change_id")
    changes = changes.withColumn("__next", F.lead("start_at").over(in_bucket))

    firsts = changes.groupBy("login_id", _BUCKET).agg(F.min("start_at").alias("__first"))
    following = firsts.select(
        "login_id", _BUCKET,
        F.lead("__first").over(Window.partitionBy("login_id").orderBy(_BUCKET)).alias("__next_bucket_first"))
    spans = changes.join(following, ["login_id", _BUCKET], "inner").select(
        "login_id", "status", "start_at", F.coalesce("__next", "__next_bucket_first").alias("end_at"))
    return spans.filter(F.col("end_at").isNotNull())


def status_time_by_day(availability: DataFrame, staff: DataFrame) -> DataFrame:
    """Per login, day and status: seconds spent in the status on that day
    and how many stretches in it (changes with a known end) started that day.

    Columns: ``login_id, username, date, status, seconds, changes``.
    """
    spans = status_spans(availability)
    start, end = F.col("start_at"), F.col("end_at")
    last_day = F.when(end > start, F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))).otherwise(F.to_date(start))
    days = spans.select("login_id", "status", "start_at", "end_at",
                        F.explode(F.sequence(F.to_date(start), last_day)).alias("date"))
    day_start = F.col("date").cast("timestamp_ntz")
    day_end = F.date_add("date", 1).cast("timestamp_ntz")
    part = _micros(F.least(end, day_end)) - _micros(F.greatest(start, day_start))
    per_day = days.groupBy("login_id", "date", "status").agg(
        F.sum(part).alias("__micros"),
        F.count_if(F.to_date(start) == F.col("date")).cast("bigint").alias("changes"))
    names = staff.select("login_id", "username")
    return per_day.join(names, "login_id", "left").select(
        "login_id", "username", "date", "status", (F.col("__micros") / F.lit(1_000_000)).alias("seconds"),
        "changes")
