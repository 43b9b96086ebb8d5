"""KPI scorecards: typing, history timelines and red/green status.

Scorecard metrics arrive as text with ``n/a``, ``-``, ``NaN``, ``Null`` or
empty cells; they are read as doubles with anything that is not a decimal
number becoming null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C

# Every metric column of a weekly scorecard, in sheet order.
SCORECARD_METRICS = (
    "score", "respond_min", "resolve_min", "sla_misses", "qos", "stale_tickets",
    "asa_sec", "ticket_variance", "asa_variance", "ar_pct",
)

# The six KPIs charted over time.
TIMELINE_METRICS = ("score", "respond_min", "resolve_min", "sla_misses", "qos", "asa_sec")

# Red thresholds per metric: (comparison, bound). A value equal to the bound,
# or missing, is green.
KPI_RED_RULES = {
    "score": ("<", 7.0),
    "respond_min": (">", 60.0),
    "resolve_min": (">", 60.0),
    "sla_misses": (">", 0.0),
    "qos": ("<", 1.8),
    "stale_tickets": (">", 0.0),
    "asa_sec": (">", 30.0),
    "ticket_variance": (">", 0.0),
    "asa_variance": (">", 0.0),
    "ar_pct": ("<", 10.0),
}

FILLER_PLATFORM = "BLANK"


def typed_scorecards(cards: DataFrame, metrics: Sequence[str] = SCORECARD_METRICS) -> DataFrame:
    """Metric text columns read as doubles (non-numbers become null)."""
    return cards.withColumns({m: C.parse_decimal(m) for m in metrics if m in cards.columns})


def long_metrics(cards: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per card row and metric: ``ids..., metric, value``."""
    return typed_scorecards(cards, metrics).unpivot(list(ids), list(metrics), "metric", "value")


def kpi_timeline(cards: DataFrame, department: str, metrics: Sequence[str] = TIMELINE_METRICS) -> DataFrame:
    """Per report date, platform and metric: the mean of one department's values.

    Filler platforms are dropped; a group whose values are all missing gets
    0. One unpivot and one aggregate instead of one pivot per KPI.
    """
    rows = cards.filter((F.col("department") == F.lit(department)) & (F.col("platform") != F.lit(FILLER_PLATFORM)))
    long = long_metrics(rows, ["report_date", "platform"], metrics)
    return long.groupBy("report_date", "platform", "metric").agg(
        F.coalesce(F.avg("value"), F.lit(0.0)).alias("value"))


def kpi_table(cards: DataFrame, department: str, metrics: Sequence[str] = TIMELINE_METRICS) -> DataFrame:
    """One department's KPIs with a row for every report date and platform, also
    where the two never meet, and a column for each metric's mean.

    A pair without any number gets 0. Filler platforms have no rows, but their
    dates count.
    """
    rows = typed_scorecards(cards.filter(F.col("department") == F.lit(department)), metrics)
    real = F.col("platform") != F.lit(FILLER_PLATFORM)
    means = rows.filter(real).groupBy("report_date", "platform").agg(*[F.avg(m).alias(m) for m in metrics])
    # The platforms are a handful of names.
    platforms = [r.platform for r in rows.filter(real).select("platform").distinct().collect()]
    names = F.array(*map(F.lit, platforms)).cast("array<string>")
    dates = rows.filter(F.col("report_date").isNotNull()).select("report_date").distinct()
    every = dates.select("report_date", F.explode(names).alias("platform"))
    return every.join(means, ["report_date", "platform"], "left").select(
        "report_date", "platform", *[F.coalesce(m, F.lit(0.0)).alias(m) for m in metrics])


def red_condition(metric_col: str = "metric", value_col: str = "value"):
    """Column that is true when a metric's value breaks its red threshold."""
    m, v = F.col(metric_col), F.col(value_col)
    expr = F.lit(False)
    for metric, (op, bound) in KPI_RED_RULES.items():
        broken = (v < F.lit(bound)) if op == "<" else (v > F.lit(bound))
        expr = F.when(m == F.lit(metric), F.coalesce(broken, F.lit(False))).otherwise(expr)
    return expr


def kpi_status(cards: DataFrame) -> DataFrame:
    """Every metric cell of every scorecard row with its red/green status."""
    long = long_metrics(cards, ["team", "report_date", "platform", "department"], SCORECARD_METRICS)
    status = F.when(red_condition(), F.lit("red")).otherwise(F.lit("green"))
    return long.withColumn("status", status)


SNAPSHOT_METRICS = ("score", "respond_min", "resolve_min", "sla_misses", "qos", "asa_sec")


def scorecard_snapshot_rows(cards: DataFrame) -> DataFrame:
    """Scorecard rows in the history layout, metrics typed, respond and
    resolve each in their own column."""
    return typed_scorecards(cards, SNAPSHOT_METRICS).select(
        "team", "report_date", "platform", "department", *SNAPSHOT_METRICS)
