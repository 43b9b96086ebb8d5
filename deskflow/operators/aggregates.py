"""Grouped counts, totals, pivots and per-key first/last picks.

All aggregates here are plain ``groupBy`` aggregates, which Spark runs as a
partial (map-side) aggregate before the shuffle and a final one after it, so
a key holding a large share of the rows costs one partial row per input
partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ONE_ROW_KEY = "__one_row_key"


def with_grand_total(rows: DataFrame, value_col: str, total_col: str = "total",
                     by: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``value_col`` over all rows (or over each ``by`` group)
    as ``total_col`` on every row.

    Without groups the total is a global aggregate (exactly one row),
    attached by a broadcast equi-join on a constant key: no single-partition
    window and no cartesian product. With groups it is a grouped aggregate
    joined back on the group keys. Spark reuses the input's shuffle for both
    sides.
    """
    total_expr = F.coalesce(F.sum(value_col), F.lit(0)).cast("bigint").alias(total_col)
    if by:
        return rows.join(rows.groupBy(*by).agg(total_expr), list(by), "inner")
    total = rows.agg(total_expr).withColumn(_ONE_ROW_KEY, F.lit(0))
    return rows.withColumn(_ONE_ROW_KEY, F.lit(0)).join(F.broadcast(total), _ONE_ROW_KEY).drop(_ONE_ROW_KEY)


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = "tickets",
             value: Column | str | None = None, drop_null_keys: bool = True) -> DataFrame:
    """Rows (or non-null ``value``s) per key; null keys are dropped by default."""
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    agg = F.count(F.lit(1)) if value is None else F.count(value)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(count_col))


def count_if_by(df: DataFrame, keys: Sequence[str], conditions: dict[str, Column]) -> DataFrame:
    """One row per key with ``count_if`` of each named condition (0 when none)."""
    aggs = [F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint").alias(name)
            for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(*aggs)


def crosstab_counts(df: DataFrame, rows: Sequence[str], col: str, values: Sequence,
                    names: Sequence[str] | None = None) -> DataFrame:
    """Count pivot over a known, small set of column values, zeros filled.

    Written as conditional counts instead of ``pivot`` so the value list is
    fixed and no extra job runs to discover it.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    aggs = [F.count_if(F.col(col) == F.lit(v)).cast("bigint").alias(n) for v, n in zip(values, names)]
    return df.groupBy(*rows).agg(*aggs)


def row_total(cols: Sequence[str]) -> Column:
    """Sum across columns, missing treated as 0."""
    expr = F.lit(0)
    for c in cols:
        expr = expr + F.coalesce(F.col(c), F.lit(0))
    return expr.cast("bigint")


def position_by(rows: DataFrame, order: Sequence[Column], name: str = "position",
                by: Sequence[str] = ()) -> DataFrame:
    """1-based distinct position in the given order, within each ``by`` group.

    Meant for already aggregated, dimension-sized rows (one per client, per
    report line): ranking needs one ordered pass over each group.
    """
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def share_of_total(rows: DataFrame, count_col: str, share_col: str = "share",
                   total_col: str = "__share_total", by: Sequence[str] = ()) -> DataFrame:
    """``count / total`` as double, with the total (per ``by`` group) attached
    by ``with_grand_total``."""
    with_total = with_grand_total(rows, count_col, total_col, by)
    return with_total.withColumn(share_col, F.try_divide(F.col(count_col).cast("double"),
                                                         F.col(total_col).cast("double"))).drop(total_col)


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order`` (deterministic duplicate removal).
    Rows that are alike in it go by their other columns, from left to right.

    Implemented as a ``min`` over a struct of the order columns and the row,
    which aggregates partially before the shuffle: a hot key never gathers
    its rows into one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in others])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others])


def literal_rows(spark, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small table of caller-given values (patterns, weekdays), built on the
    JVM from literals so no Python worker is involved."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    one = spark.range(1)
    return one.select(F.explode(F.array(*structs)).alias("__r")).select(*[F.col(f"__r.{n}").alias(n) for n in names])


def pivot_mean(df: DataFrame, rows: Sequence[str], col: str, values: Sequence, value: str) -> DataFrame:
    """Mean of ``value`` per row key and each listed ``col`` value (the wide
    KPI layout); missing values are skipped, empty cells are null."""
    aggs = [F.avg(F.when(F.col(col) == F.lit(v), F.col(value))).alias(str(v)) for v in values]
    return df.groupBy(*rows).agg(*aggs)


def set_overlaps(df: DataFrame, sets: dict[str, Column]) -> DataFrame:
    """Sizes of named row sets and of the intersection of every two of them.

    Each row gets a bit for every set that it belongs to, and rows are counted
    by their bits. The pairs are then made from these counts, of which there
    are few, so the data is read once, however many sets there are. One row
    per pair, also for sets that share nothing: ``left_set`` (the first name
    by code point), ``right_set``, ``left_rows``, ``right_rows``, ``both_rows``.
    """
    names = sorted(sets)
    bits = F.lit(0).cast("bigint")
    for i, name in enumerate(names):
        bits = bits + F.when(sets[name], F.lit(1 << i)).otherwise(F.lit(0))
    counts = df.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    has = {name: F.col("bits").bitwiseAND(1 << i) != 0 for i, name in enumerate(names)}
    sizes = {name: F.coalesce(F.sum(F.when(has[name], F.col("n"))), F.lit(0)) for name in names}
    pairs = [F.struct(F.lit(a).alias("left_set"), F.lit(b).alias("right_set"), sizes[a].alias("left_rows"),
                      sizes[b].alias("right_rows"),
                      F.coalesce(F.sum(F.when(has[a] & has[b], F.col("n"))), F.lit(0)).alias("both_rows"))
             for a, b in combinations(names, 2)]
    return counts.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
