"""Neighbours and running totals along time, without one task per key.

A window over a key puts all its rows into one task, and one ticket, engineer
or host may hold a large share of all rows. Both functions here therefore
order rows within time buckets of a key and settle what crosses a bucket's
edge from a few rows per bucket, so that the work of one task follows the
length of a bucket and the number of buckets, not the size of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__time_bucket"


def with_neighbours(rows: DataFrame, keys: Sequence[str], order: Sequence[str], previous: dict[str, str],
                    following: dict[str, str], bucket: str = "hour") -> DataFrame:
    """Add values of the row before and after each row of the same keys.

    ``order`` starts with a timestamp that is never null and must order the
    rows of a key without ties. ``previous`` and ``following`` map new column
    names to the columns they take from the neighbour; they are null at the
    ends of a key. Only the first and last row of each bucket take part in the
    ordering over the whole key.
    """
    at = order[0]
    new = {name: ("lag", source) for name, source in previous.items()}
    new |= {name: ("lead", source) for name, source in following.items()}

    def beside(window) -> dict:
        return {name: getattr(F, way)(source).over(window) for name, (way, source) in new.items()}

    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    ordered = rows.withColumn(_BUCKET, F.date_trunc(bucket, at)).withColumns(
        beside(inside) | {"__first": F.lag(at).over(inside).isNull(), "__last": F.lead(at).over(inside).isNull()})
    edge = F.col("__first") | F.col("__last")
    over_key = beside(Window.partitionBy(*keys).orderBy(*order))
    missing = {"lag": F.col("__first"), "lead": F.col("__last")}
    edges = ordered.where(edge).withColumns({f"__{name}": column for name, column in over_key.items()})
    edges = edges.withColumns({name: F.when(missing[way], F.col(f"__{name}")).otherwise(F.col(name))
                               for name, (way, _) in new.items()})
    names = [*rows.columns, *new]
    return ordered.where(~edge).select(*names).unionByName(edges.select(*names))


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], amounts: dict[str, str],
                   bucket: str = "hour") -> DataFrame:
    """Add the sum of amounts over each row and all rows before it in its keys.

    ``order`` starts with a timestamp; it and the keys are never null. Rows that
    tie in all of ``order`` share the total that includes them all. ``amounts`` maps new
    column names to the summed columns. Totals of whole buckets are summed up
    first and carried into the buckets after them.
    """
    keys = list(keys)
    bucketed = rows.withColumn(_BUCKET, F.date_trunc(bucket, order[0]))
    sums = bucketed.groupBy(*keys, _BUCKET).agg(*[F.sum(source).alias(name) for name, source in amounts.items()])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*keys, _BUCKET, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__{name}")
                                            for name in amounts])
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    within = bucketed.withColumns({name: F.sum(source).over(inside) for name, source in amounts.items()})
    return within.join(carried, [*keys, _BUCKET]).select(
        *rows.columns, *[(F.coalesce(F.col(name), F.lit(0)) + F.col(f"__{name}")).alias(name) for name in amounts])
