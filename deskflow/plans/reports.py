"""Weekly report tables over a team's typed ticket log.

Each report takes the output of ``deskflow.sources.exports.weekly_log`` (or
any frame with its typed columns: ``client``, ``owner``, ``shift_id``,
``automation`` and ``miss_sla`` as booleans, ``created_ts`` and ``date``)
and returns a small result table. Every exported row counts, repeats
included, because the weekly sheets are the unit being reported on.

Text keys compare exactly as stored; null keys never form a group. The
client and shift reports take optional ``by`` columns (for example ``team``
and ``report_date``) so that one job reports every team and week at once,
with totals and rankings per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators.aggregates import (
    count_by,
    count_if_by,
    crosstab_counts,
    literal_rows,
    position_by,
    row_total,
    share_of_total,
    with_grand_total,
)

WEEKDAY_COLUMNS = tuple(d.lower() for d in C.WEEKDAYS)

# Workload colour bands: upper bound of each band, inclusive, and its colour.
WORKLOAD_BANDS = ((20, "green"), (40, "yellow"), (60, "orange"))
WORKLOAD_TOP_BAND = "red"


def _clients_with_total(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_grand_total(count_by(log, [*by, "client"]), "tickets", by=by)


def volume_by_client(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tickets per client, largest first, with each client's share and position.

    The position is a ranking over the per-client counts, whose size is
    bounded by the client accounts, not by the number of tickets.
    """
    counts = share_of_total(count_by(log, [*by, "client"]), "tickets", by=by)
    ranked = position_by(counts, [F.desc("tickets"), F.asc("client")], by=by)
    return ranked.select(*by, "client", "tickets", "share", F.col("position").cast("int"))


def volume_by_shift(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per shift: tickets that have a client, and the total over all shifts."""
    counts = count_by(log, [*by, "shift_id"], value=F.col("client"))
    return with_grand_total(counts, "tickets", by=by).select(*by, "shift_id", "tickets", "total")


def automated_by_client(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tickets with automation, per client, with the total."""
    return _clients_with_total(log.filter(F.col("automation") == F.lit(True)), by)


def unautomated_by_client(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tickets without automation, per client, with the total."""
    return _clients_with_total(log.filter(F.col("automation") == F.lit(False)), by)


def automation_coverage(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tickets (with a client) whose automation was present or missing."""
    labelled = log.filter(F.col("client").isNotNull()).withColumn(
        "label", F.when(F.col("automation"), F.lit("present")).when(~F.col("automation"), F.lit("missing")))
    return count_by(labelled, [*by, "label"])


def automated_misses_by_client(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """SLA misses on tickets that had automation, per client, with the total."""
    return _clients_with_total(log.filter((F.col("miss_sla") == F.lit(True))
                                          & (F.col("automation") == F.lit(True))), by)


def misses_by_shift(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """SLA misses per shift, with the total."""
    counts = count_by(log.filter(F.col("miss_sla") == F.lit(True)), [*by, "shift_id"])
    return with_grand_total(counts, "tickets", by=by).select(*by, "shift_id", "tickets", "total")


def misses_by_client(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """SLA misses per client, with the total."""
    return _clients_with_total(log.filter(F.col("miss_sla") == F.lit(True)), by)


def sla_outcome_by_client(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Met and missed counts per client, and met plus missed over all clients."""
    per_client = count_if_by(log.filter(F.col("client").isNotNull()), [*by, "client"], {
        "met": F.col("miss_sla") == F.lit(False),
        "missed": F.col("miss_sla") == F.lit(True),
    }).withColumn("__both", F.col("met") + F.col("missed"))
    return with_grand_total(per_client, "__both", by=by).drop("__both")


def sla_outcome_by_priority(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per priority label: tickets, SLA met and missed counts, and the share
    of the tickets that missed (rows with an unreadable flag count only as
    tickets)."""
    missed = F.col("miss_sla") == F.lit(True)
    return log.groupBy(*by, "priority").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.count_if(F.col("miss_sla") == F.lit(False)).cast("bigint").alias("met"),
        F.count_if(missed).cast("bigint").alias("missed"),
    ).withColumn("missed_share", F.col("missed") / F.col("tickets"))


def missed_sla_summary(log: DataFrame) -> DataFrame:
    """Number of misses and the sorted distinct clients among them."""
    misses = log.filter(F.col("miss_sla") == F.lit(True))
    return misses.agg(
        F.count(F.lit(1)).cast("bigint").alias("misses"),
        F.sort_array(F.collect_set("client")).alias("clients"),
    )


def miss_automation_overlap(log: DataFrame) -> DataFrame:
    """Rows that missed the SLA, had automation, and both."""
    return log.agg(
        F.count_if(F.col("miss_sla") == F.lit(True)).cast("bigint").alias("missed"),
        F.count_if(F.col("automation") == F.lit(True)).cast("bigint").alias("automated"),
        F.count_if((F.col("miss_sla") == F.lit(True)) & (F.col("automation") == F.lit(True))).cast("bigint").alias("both"),
    )


def report_date_span(log: DataFrame) -> DataFrame:
    """First and last ticket date in the log (null when no time parses)."""
    return log.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def _with_owner_kind(log: DataFrame, bot_pattern: str) -> DataFrame:
    return log.filter(F.col("date").isNotNull()).withColumn("__kind", C.owner_kind("owner", bot_pattern))


def daily_misses_by_owner_kind(log: DataFrame, bot_pattern: str = C.BOT_OWNER_PATTERN) -> DataFrame:
    """Per day: all tickets, misses owned by engineers and by bots.

    Days with no classified miss are left out; ownerless tickets count in
    the day's total only.
    """
    missed = F.col("miss_sla") == F.lit(True)
    per_day = count_if_by(_with_owner_kind(log, bot_pattern), ["date"], {
        "tickets": F.lit(True),
        "engineer_misses": missed & (F.col("__kind") == F.lit("engineer")),
        "bot_misses": missed & (F.col("__kind") == F.lit("bot")),
    })
    return per_day.filter(F.col("engineer_misses") + F.col("bot_misses") > 0)


def daily_volume_by_owner_kind(log: DataFrame, bot_pattern: str = C.BOT_OWNER_PATTERN) -> DataFrame:
    """Per day: all tickets, and tickets owned by engineers and by bots."""
    per_day = count_if_by(_with_owner_kind(log, bot_pattern), ["date"], {
        "tickets": F.lit(True),
        "engineer": F.col("__kind") == F.lit("engineer"),
        "bot": F.col("__kind") == F.lit("bot"),
    })
    return per_day.filter(F.col("engineer") + F.col("bot") > 0)


def daily_volume_by_shift(log: DataFrame) -> DataFrame:
    """Per day: all tickets and tickets of shifts 1, 2 and 3 (3 takes any higher shift)."""
    return count_if_by(log.filter(F.col("date").isNotNull()), ["date"], {
        "tickets": F.lit(True),
        "shift_1": F.col("shift_id") == F.lit(1),
        "shift_2": F.col("shift_id") == F.lit(2),
        "shift_3": F.col("shift_id") >= F.lit(3),
    })


def _key_client_engineer_rows(log: DataFrame, client_pattern: str, bot_pattern: str) -> DataFrame:
    owner = F.col("owner")
    kept = log.filter(F.col("client").contains(client_pattern) & F.col("created_ts").isNotNull()
                      & (owner.isNull() | ~owner.rlike(bot_pattern)))
    return kept.select(F.coalesce(owner, F.lit("No Owner")).alias("owner"),
                       C.weekday_name("created_ts").alias("day"))


def engineer_workload(log: DataFrame, client_pattern: str,
                      bot_pattern: str = C.BOT_OWNER_PATTERN) -> DataFrame:
    """Key-client tickets per engineer and weekday (Sunday first) with a total.

    Bots are left out; tickets without an owner are grouped as ``No Owner``.
    Every row counts, resolved or not.
    """
    rows = _key_client_engineer_rows(log, client_pattern, bot_pattern)
    pivot = crosstab_counts(rows, ["owner"], "day", C.WEEKDAYS, WEEKDAY_COLUMNS)
    return pivot.withColumn("total", row_total(WEEKDAY_COLUMNS))


def band_of(count_col: str) -> F.Column:
    """Colour band of a daily ticket count."""
    c = F.col(count_col)
    expr = None
    for upper, colour in WORKLOAD_BANDS:
        expr = F.when(c <= F.lit(upper), F.lit(colour)) if expr is None else expr.when(c <= F.lit(upper), F.lit(colour))
    return expr.otherwise(F.lit(WORKLOAD_TOP_BAND))


def workload_bands(workload: DataFrame) -> DataFrame:
    """One row per engineer and weekday with the count's colour band (totals get none)."""
    long = workload.unpivot(["owner"], list(WEEKDAY_COLUMNS), "__day", "tickets")
    day = F.initcap(F.col("__day"))
    return long.select("owner", day.alias("day"), "tickets", band_of("tickets").alias("band"))


def engineer_misses_by_day_client(log: DataFrame, bot_pattern: str = C.BOT_OWNER_PATTERN) -> DataFrame:
    """SLA misses not owned by a bot (ownerless ones count), per day and client."""
    owner = F.col("owner")
    kept = log.filter((F.col("miss_sla") == F.lit(True)) & (owner.isNull() | ~owner.rlike(bot_pattern)))
    return count_by(kept, ["date", "client"], count_col="misses")


def client_scorecard(exports: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Per client prefix: mean respond and resolve minutes and SLA misses.

    A row belongs to every pattern its client starts with (case-sensitive).
    Minute text that is not a number counts as 0 in the means. Each pattern
    gets a row; one without tickets has null means and 0 misses.
    """
    client = F.col("client")
    matched = F.array_compact(F.array(*[F.when(client.startswith(p), F.lit(p)) for p in patterns]))
    tagged = exports.select(F.explode(matched).alias("pattern"),
                            C.number_or_zero("respond_min").alias("respond"),
                            C.number_or_zero("resolve_min").alias("resolve"),
                            (F.col("miss_sla") == F.lit("Yes")).alias("missed"))
    per_pattern = tagged.groupBy("pattern").agg(
        F.avg("respond").alias("respond_mean"), F.avg("resolve").alias("resolve_mean"),
        F.count_if("missed").cast("bigint").alias("sla_misses"))
    every = literal_rows(exports.sparkSession, [(p,) for p in patterns], ["pattern"])
    # per_pattern has at most one row per caller-given pattern.
    return every.join(F.broadcast(per_pattern), "pattern", "left").select(
        "pattern", "respond_mean", "resolve_mean",
        F.coalesce("sla_misses", F.lit(0)).cast("bigint").alias("sla_misses"))


def segment_clients(log: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per (row, segment rule its client matches anywhere, case-sensitive).

    Segments may overlap, so a row can appear under several segments; rows
    matching no rule are left out. One scan, no join.
    """
    client = F.col("client")
    tags = F.array_compact(F.array(*[F.when(client.rlike(p), F.lit(name)) for name, p in rules.items()]))
    return log.withColumn("segment", F.explode(tags))
