"""Daily open-ticket backlog per department.

A ticket enters its department's backlog on the day it is created and
leaves it on the day it is resolved. The resolution time is the creation
time plus the resolution summary's ``resolve_seconds`` (never earlier than
the creation). A resolved ticket whose resolution time is unknown leaves
the backlog on its creation day and is counted apart, so it is never
reported as open. Tickets without a department form their own group.

The tickets are scanned once: one partial aggregate of day events per
department, running sums over each department's event days, and quiet days
generated from the event days (no join of departments with days). The
window holds one row per department and event day, so its size follows the
time span, not the ticket count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST = "__last_day"
_KEY = "__one_row_key"


def resolution_time() -> Column:
    """When a resolved ticket left the backlog; null if open or unknown."""
    resolved_at = F.timestamp_add("SECOND", F.col("resolve_seconds"), F.col("created_at"))
    return F.when(F.col("is_resolved") & F.col("resolve_seconds").isNotNull(),
                  F.greatest(F.col("created_at"), resolved_at))


def daily_backlog(tickets: DataFrame, org_units: DataFrame) -> DataFrame:
    """Per department and day: tickets created, resolved, resolved at an
    unknown time, and open at the end of the day.

    Every day from the department's first creation day to the last day on
    which any ticket was created or resolved gets a row.
    """
    unknown = F.col("is_resolved") & F.col("resolve_seconds").isNull()
    # Each ticket gives its creation event and, when known, its resolution
    # event, from one scan of the table.
    events = F.array(
        F.struct(F.to_date("created_at").alias("date"), F.lit(1).alias("created"), F.lit(0).alias("resolved"),
                 unknown.cast("int").alias("unknown")),
        F.struct(F.to_date(resolution_time()).alias("date"), F.lit(0).alias("created"),
                 F.lit(1).alias("resolved"), F.lit(0).alias("unknown")))
    daily = tickets.select("department_id", F.inline(events)).filter(F.col("date").isNotNull()).groupBy(
        "department_id", "date").agg(
        F.sum("created").cast("bigint").alias("created"),
        F.sum("resolved").cast("bigint").alias("resolved"),
        F.sum("unknown").cast("bigint").alias("resolved_unknown_time"))

    # Running sums over each department's event days, then every event day
    # is spread over the quiet days up to the next event day (or the last
    # day of the data), which carry the same open count and no events.
    by_day = Window.partitionBy("department_id").orderBy("date")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    open_at_end = F.sum(F.col("created") - F.col("resolved") - F.col("resolved_unknown_time")).over(running)
    event_days = daily.select("*", open_at_end.cast("bigint").alias("open_at_end"),
                              F.lead("date").over(by_day).alias("__next"))
    # One row: the last day of the data, attached to every event day by a
    # broadcast equi-join on a constant key.
    last = event_days.agg(F.max("date").alias(_LAST)).withColumn(_KEY, F.lit(0))
    spans = event_days.withColumn(_KEY, F.lit(0)).join(F.broadcast(last), _KEY)
    until = F.coalesce(F.date_sub("__next", 1), F.col(_LAST))
    filled = spans.select("*", F.explode(F.sequence("date", until)).alias("__day"))
    same = F.col("__day") == F.col("date")
    days = filled.select(
        "department_id", F.col("__day").alias("date"),
        *[F.when(same, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("created", "resolved", "resolved_unknown_time")],
        "open_at_end")

    names = org_units.filter(F.col("unit_type") == F.lit("department")).select(
        F.col("unit_id").alias("department_id"), F.col("name").alias("department"))
    return days.join(names, "department_id", "left").select(
        "department_id", "department", "date", "created", "resolved", "resolved_unknown_time", "open_at_end")
