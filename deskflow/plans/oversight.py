"""Checks on the desk itself: disturbances, staffing, restated figures, weekly
KPIs computed from the source tables, and references that lead nowhere."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.operators.aggregates import literal_rows
from deskflow.operators.timelines import running_totals, with_neighbours
from deskflow.plans import tickets as T
from deskflow.plans.scorecards import KPI_RED_RULES

QUIET_MINUTES = 30
SLA_SECONDS = 900


def _micros(ts: str | Column) -> Column:
    return F.unix_micros((F.col(ts) if isinstance(ts, str) else ts).cast("timestamp"))


def _whole_seconds(micros: Column) -> Column:
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def week_end(ts: str | Column) -> Column:
    """The Sunday after the week (from Sunday) of a time."""
    day = F.to_date(ts)
    return F.date_add(day, 8 - F.dayofweek(day))


def alert_episodes(links: DataFrame, tickets: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Each host's known-state alerts, gathered into episodes that end when the
    host stays quiet for longer than ``quiet_minutes``.

    An episode counts its alerts (repeats too), critical ones, distinct tickets,
    open ones among them, and their clients. A host with very many alerts is
    ordered within hours.
    """
    alerts = links.where("kind = 'monitor' AND host IS NOT NULL AND state <> 'UNKNOWN'").select(
        "host", "linked_at", "link_id", "ticket_id", "state")
    order = ["linked_at", "link_id"]
    after_quiet = F.col("before").isNull() | (_micros("linked_at") - _micros("before") > quiet_minutes * 60_000_000)
    starts = with_neighbours(alerts, ["host"], order, {"before": "linked_at"}, {}).withColumn("starts", after_quiet.cast("int"))
    per_ticket = running_totals(starts, ["host"], order, {"episode": "starts"}).groupBy("host", "episode", "ticket_id").agg(
        F.min("linked_at").alias("started_at"), F.max("linked_at").alias("ended_at"), F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("state") == "CRITICAL").alias("critical"))
    known = per_ticket.join(tickets.select("ticket_id", "is_resolved", "account_id"), "ticket_id", "left")
    return known.groupBy("host", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("alerts").cast("bigint").alias("alerts"), F.sum("critical").cast("bigint").alias("critical_alerts"),
        F.count("ticket_id").cast("bigint").alias("tickets"), F.count_if(~F.col("is_resolved")).cast("bigint").alias("open_tickets"),
        F.count_distinct("account_id").cast("bigint").alias("accounts")).drop("episode")


def hourly_call_cover(calls: DataFrame, availability: DataFrame) -> DataFrame:
    """Callers waiting against engineers available, for every clock hour.

    A call waits until it is bridged or ends; an engineer is available from an
    ``available`` status until the next change. All stretches are cut at full
    hours; within an hour, running totals over their starts and ends tell how
    many waited and were available at any instant.
    """
    waits = calls.select(F.col("queued_at").alias("since"), F.coalesce("bridged_at", "ended_at").alias("until"),
                         F.lit(1).alias("waiting"), F.lit(0).alias("available"))
    changes = availability.groupBy("login_id", "changed_at").agg(F.max_by("status", "change_id").alias("status"))
    spells = with_neighbours(changes, ["login_id"], ["changed_at"], {}, {"until": "changed_at"}).where(
        F.lower("status") == "available").select(
        F.col("changed_at").alias("since"), "until", F.lit(0).alias("waiting"), F.lit(1).alias("available"))
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.date_trunc("hour", F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    parts = waits.unionByName(spells).where("until > since").withColumn(
        "hour", F.explode(F.sequence(F.date_trunc("hour", "since").cast("timestamp_ntz"), last.cast("timestamp_ntz"), hour)))
    edge = lambda at, sign: F.struct(at.cast("timestamp_ntz").alias("at"), (F.col("waiting") * sign).alias("waiting"),
                                     (F.col("available") * sign).alias("available"))
    edges = parts.select("hour", F.inline(F.array(edge(F.greatest("since", "hour"), 1),
                                                  edge(F.least(F.col("until"), F.col("hour") + hour), -1))))
    instants = edges.groupBy("hour", "at").agg(F.sum("waiting").alias("w"), F.sum("available").alias("a"))
    levels = running_totals(instants, ["hour"], ["at"], {"waiting": "w", "available": "a"}, bucket="minute")
    spans = with_neighbours(levels, ["hour"], ["at"], {}, {"until": "at"}, bucket="minute")
    length = F.coalesce(_micros("until") - _micros("at"), F.lit(0))
    return spans.groupBy("hour").agg(
        _whole_seconds(F.sum(length * F.col("waiting"))).alias("waiting_seconds"),
        _whole_seconds(F.sum(length * F.col("available"))).alias("available_seconds"),
        F.max("waiting").cast("bigint").alias("waiting_peak"),
        _whole_seconds(F.sum(F.when(F.col("waiting") > F.col("available"), length).otherwise(0))).alias("short_seconds"))


def department_scorecard(tickets: DataFrame, history: DataFrame, calls: DataFrame, staff: DataFrame,
                         org_units: DataFrame) -> DataFrame:
    """Every department's weekly KPIs, from tickets by creation and bridged calls
    by queueing, and how many of the KPIs are red by the scorecard's rules."""
    sla = T.response_sla(tickets, history).select("ticket_id", "respond_min", "miss_sla")
    keys = ["report_date", "department_id"]
    logged = tickets.where("department_id IS NOT NULL").join(sla, "ticket_id").groupBy(
        week_end("created_at").alias("report_date"), "department_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("respond_min").alias("respond_min"),
        F.avg(F.col("resolve_seconds") / 60).alias("resolve_min"), F.count_if("miss_sla").alias("sla_misses"))
    answered = calls.where("bridged_at IS NOT NULL").join(
        staff.where("department_id IS NOT NULL").select("login_id", "department_id"), "login_id").groupBy(
        week_end("queued_at").alias("report_date"), "department_id").agg(
        F.avg((_micros("bridged_at") - _micros("queued_at")) / 1_000_000).alias("asa_sec"))
    cards = logged.join(answered, keys, "full").join(
        T.unit_names(org_units, "department", "department_id", "department"), "department_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("tickets", "sla_misses")}
    cards = cards.withColumns(counts)
    red = reduce(Column.__add__, [F.when(F.col(kpi) > KPI_RED_RULES[kpi][1], 1).otherwise(0)
                                  for kpi in ("respond_min", "resolve_min", "sla_misses", "asa_sec")])
    return cards.select("report_date", "department_id", "department", "tickets", "respond_min", "resolve_min",
                        "sla_misses", "asa_sec", red.cast("int").alias("red_kpis"))


def sla_restatement(tickets: DataFrame, history: DataFrame, org_units: DataFrame,
                    sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """SLA misses per week and department as reported at the week's end, and as
    they stand with the log rows of that week that arrived later.

    The log is first summed up per ticket, week of action and week of arrival,
    so a ticket with very many rows is small before it meets its creation time.
    """
    log = history.where("action_at IS NOT NULL").groupBy(
        "ticket_id", week_end("action_at").alias("acted"), week_end("updated_at").alias("arrived")).agg(
        F.max(F.when(F.col("status_id") == T.STATUS_NEW, F.col("action_at"))).alias("last_new"))
    week = tickets.select("ticket_id", "department_id", "created_at", week_end("created_at").alias("report_date"))
    late = F.col("arrived") > F.col("report_date")
    judged = week.join(log, "ticket_id", "left").groupBy("ticket_id", "department_id", "created_at", "report_date").agg(
        *[F.max(F.when((F.col("acted") <= F.col("report_date")) & seen, F.col("last_new"))).alias(name)
          for name, seen in (("reported", ~late), ("restated", F.lit(True)))],
        F.max((F.col("acted") <= F.col("report_date")) & late).alias("late"))
    missed = lambda at: F.count_if(_micros(at) - _micros("created_at") >= sla_seconds * 1_000_000).cast("bigint")
    weekly = judged.groupBy("report_date", "department_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"), missed("reported").alias("reported_misses"),
        missed("restated").alias("restated_misses"), F.count_if("late").cast("bigint").alias("late_tickets"))
    names = T.unit_names(org_units, "department", "department_id", "department")
    return weekly.join(names, "department_id", "left").select(
        "report_date", "department_id", "department", "tickets", "reported_misses", "restated_misses", "late_tickets")


class Reference(NamedTuple):
    """``column`` of ``source`` names a row of ``target``; ``kind`` narrows the target."""
    source: str
    column: str
    target: str
    kind: str = ""


REFERENCES = (
    Reference("tickets", "master_ticket_id", "tickets"), Reference("tickets", "account_id", "accounts"),
    Reference("tickets", "owner_id", "staff"), Reference("tickets", "department_id", "org_units", "department"),
    Reference("tickets", "queue_id", "org_units", "queue"), Reference("ticket_history", "ticket_id", "tickets"),
    Reference("ticket_history", "department_id", "org_units", "department"),
    Reference("ticket_history", "queue_id", "org_units", "queue"), Reference("ticket_links", "ticket_id", "tickets"),
    Reference("case_transactions", "case_id", "ticket_links", "case"), Reference("availability_history", "login_id", "staff"),
    Reference("call_sessions", "account_id", "accounts"), Reference("call_sessions", "login_id", "staff"),
    Reference("call_log", "call_id", "call_sessions"), Reference("staff", "department_id", "org_units", "department"),
)


def _targets(tables: dict[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """Every value that a reference may have: ``target``, ``kind``, ``value``."""
    found = []
    for target, kind in sorted({(r.target, r.kind) for r in references}):
        rows, key = tables[target], tables[target].columns[0]
        if target == "org_units":
            rows = rows.where(F.col("unit_type") == kind)
        elif target == "ticket_links":
            rows, key = rows.where(F.col("kind") == kind), "ref_id"
        found.append(rows.select(F.lit(target).alias("target"), F.lit(kind).alias("kind"), F.col(key).alias("value")))
    return reduce(DataFrame.unionByName, found).where("value IS NOT NULL").distinct()


def reference_rows(tables: dict[str, DataFrame], references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """Every reference of every row: ``source``, the row's ``key``, ``column_name``,
    ``target``, ``kind`` and ``value``. Each table is read once."""
    found = []
    for source in sorted({r.source for r in references}):
        own = [F.struct(F.lit(r.column).alias("column_name"), F.lit(r.target).alias("target"), F.lit(r.kind).alias("kind"),
                        F.col(r.column).alias("value")) for r in references if r.source == source]
        found.append(tables[source].select(F.lit(source).alias("source"), F.col(tables[source].columns[0]).alias("key"),
                                           F.inline(F.array(*own))))
    return reduce(DataFrame.unionByName, found)


def reference_values(tables: dict[str, DataFrame], references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """Each value of each reference, how many rows have it (``n``), and whether it
    is an ``orphan``, a value without a target. Rows are counted before the join."""
    values = reference_rows(tables, references).groupBy("source", "column_name", "target", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"))
    known = _targets(tables, references).withColumn("known", F.lit(True))
    return values.join(known, ["target", "kind", "value"], "left").withColumn(
        "orphan", F.col("value").isNotNull() & F.col("known").isNull())


def reference_audit(values: DataFrame, references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """One row per reference, with rows checked, missing and orphaned."""
    keys = ["source", "column_name", "target"]
    sums = values.groupBy(*keys).agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("orphan"), F.col("n"))).alias("orphans"), F.count_if("orphan").alias("orphan_values"))
    every = literal_rows(values.sparkSession, [(r.source, r.column, r.target) for r in references], keys)
    return every.join(sums, keys, "left").select(*keys, *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("checked", "missing", "orphans", "orphan_values")])
