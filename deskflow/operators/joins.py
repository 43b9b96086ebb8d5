"""Join patterns the reports need beyond plain equi-joins.

``range_join`` pairs each anchor row with the event rows whose time lies in
the anchor's ``[lo, hi]`` window. A bare range condition plans as a nested
loop over both sides; instead each anchor is expanded into the fixed-width
time buckets its window touches, both sides are equi-joined on the bucket
(a hash-partitioned shuffle join, split by adaptive execution when one
bucket is hot), and the exact bounds are applied afterwards. Every event
falls into exactly one bucket, so no pair is produced twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a UTC wall-clock timestamp."""
    return F.unix_seconds(ts.cast("timestamp"))


def range_join(anchors: DataFrame, events: DataFrame, lo: Column, hi: Column, event_ts: Column,
               bucket_seconds: int = 1800, on: Sequence[str] = ()) -> DataFrame:
    """Pairs of ``anchors`` and ``events`` with ``lo <= event_ts <= hi``.

    ``lo``, ``hi`` are expressions over ``anchors``; ``event_ts`` over
    ``events``. Optional ``on`` columns must also be equal. Anchors whose
    window is empty (``lo > hi`` or a null bound) never pair. Columns of
    both sides are kept, so give them distinct names first. The join is
    inner only: the exact bounds are applied after the bucket join, which
    would turn an outer join's unmatched rows into repeats or drop them.
    """
    width = F.lit(bucket_seconds).cast("bigint")
    lo_s, hi_s = epoch_seconds(lo), epoch_seconds(hi)
    a = anchors.withColumn("__lo", lo).withColumn("__hi", hi).filter(
        F.col("__lo").isNotNull() & F.col("__hi").isNotNull() & (F.col("__lo") <= F.col("__hi")))
    a = a.withColumn(_BUCKET, F.explode(F.sequence(F.floor(lo_s / width), F.floor(hi_s / width))))
    e = events.withColumn("__ts", event_ts).filter(F.col("__ts").isNotNull()).withColumn(
        _BUCKET, F.floor(epoch_seconds(F.col("__ts")) / width))
    joined = a.join(e, [_BUCKET, *on], "inner")
    inside = (F.col("__ts") >= F.col("__lo")) & (F.col("__ts") <= F.col("__hi"))
    return joined.filter(inside).drop(_BUCKET, "__lo", "__hi", "__ts")


def left_join_split_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A left outer join written so that a key holding a large share of the
    right side can still be split across tasks.

    Adaptive execution splits a skewed partition on the right side of an
    inner join but not of a left outer join (unmatched left rows must appear
    once). The result is the inner join plus the left rows without any
    match (a left-anti join against the right side's distinct keys), with
    the right side's columns null.
    """
    keys = list(keys)
    matched = left.join(right, keys, "inner")
    unmatched = left.join(right.select(*keys).distinct(), keys, "left_anti")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in right.schema.fields if f.name not in keys}
    return matched.unionByName(unmatched.withColumns(missing))


# A key is hot when it holds more than this part of all rows; fewer keys than
# its inverse can be hot, which bounds the table of hot keys.
HOT_SHARE = 1 / 1000


def join_spread_hot_keys(rows: DataFrame, values: DataFrame, key: str, count_col: str, total: int) -> DataFrame:
    """Inner join of many rows with one row of ``values`` per key, where a key
    may hold a large share of the rows.

    ``count_col`` of ``values`` tells how many of the ``total`` rows have the
    key. Rows of hot keys (under a thousand keys by definition) stay where
    they are and meet a broadcast table; the rest is joined by key.
    """
    is_hot = F.col(count_col) > F.lit(total * HOT_SHARE)
    hot = values.where(is_hot).drop(count_col)
    stay = rows.join(F.broadcast(hot), key, "inner")
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(
        values.where(~is_hot).drop(count_col), key, "inner")
    return stay.unionByName(rest)
