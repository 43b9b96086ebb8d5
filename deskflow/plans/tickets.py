"""Ticket facts and the weekly ticket log.

The ticket log combines four sources per ticket: the ticket row, its change
history, its links (case, monitor alerts, change, problem, project,
calendar, correlation, automation runs) and the correspondence of its case.

Design for scale:

- Every per-ticket fact from the history or the links is one ``groupBy``
  aggregate. Spark aggregates partially before the shuffle, so a runaway
  ticket holding a tenth of the history costs one partial row per input
  partition instead of a hot task; no window is partitioned by ticket.
- The week filter applies to tickets only; a ticket's history, links and
  children may lie outside its week. History, links and correspondence are
  reduced to the week's tickets by a semi-join before they are aggregated
  (broadcast when the week's ids are small enough, else one shuffle on
  ``ticket_id`` that the aggregate reuses); children are counted over all
  tickets.
- Row-multiplying links (case links, distinct alert hosts) are reduced to
  one row per key before they are joined, and every join on ``ticket_id``
  reuses the same hash partitioning.
- Dimensions (accounts, staff, org units) are joined without hints: Spark
  broadcasts them when their size is under the broadcast threshold and
  falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators.components import components
from deskflow.operators.joins import left_join_split_hot_keys
from deskflow.operators.timelines import with_neighbours

# History actions that count as an engineer or automation picking a ticket up.
PICKUP_ACTIONS = ("User Ticket Pickup", "User Ticket Update", "Automation Update")
STATUS_NEW = 1
STATUS_RESOLVED = 6

# Ticket types by link kind, in the order the first match wins.
TYPE_ORDER = ("calendar", "change", "problem", "project", "monitor")
DEFAULT_TYPE = "incident"
UNKNOWN_STATE = "UNKNOWN"

CALENDAR_BOT = "Calendar Bot"
PROJECT_WORD = "project"

# Working shifts as (shift_id, start_hour, end_hour); a shift crossing
# midnight never matches and the hour falls to the default shift.
SHIFTS = ((1, 6, 14), (2, 14, 22), (3, 22, 6))
DEFAULT_SHIFT = 2


def as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    d = value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
    return dt.datetime.combine(d, dt.time())


def wall_clock(moment: dt.datetime) -> Column:
    """A literal without a zone. It is made from text, since a Python datetime
    would be converted from the zone of the machine that plans the query."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def previous_week_bounds(as_of: str | dt.date, weeks: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` of the last ``weeks`` full Sunday-to-Sunday weeks before ``as_of``."""
    d = as_datetime(as_of).date()
    week_start = d - dt.timedelta(days=(d.weekday() + 1) % 7)
    end = dt.datetime.combine(week_start, dt.time())
    return end - dt.timedelta(days=7 * weeks), end


def previous_week(tickets: DataFrame, as_of: str | dt.date, ts_col: str = "created_at", weeks: int = 1) -> DataFrame:
    """Tickets created in the last full week (or ``weeks`` weeks) before
    ``as_of``, open or resolved.

    The bounds are literals, so the range reaches the Parquet scan as a
    pushed filter and row groups outside the weeks are skipped.
    """
    start, end = previous_week_bounds(as_of, weeks)
    ts = F.col(ts_col)
    return tickets.filter((ts >= wall_clock(start)) & (ts < wall_clock(end)))


def created_between(tickets: DataFrame, start: str | dt.date, end: str | dt.date,
                    ts_col: str = "created_at") -> DataFrame:
    """Inclusive range from ``start`` 00:00 to ``end`` 00:00 (the end date's midnight)."""
    ts = F.col(ts_col)
    return tickets.filter(ts.between(wall_clock(as_datetime(start)), wall_clock(as_datetime(end))))


# ---------------------------------------------------------------- history


def history_summary(history: DataFrame) -> DataFrame:
    """One row per ticket with every fact the log takes from the history.

    ``first_pickup_at``, ``last_new_at``, ``resolved_at``,
    ``logged_created_at``, ``initial_queue_id`` (queue of the earliest row
    by action time, null allowed; on a tie a null queue, else the smallest)
    and ``initial_department_id`` (earliest non-null department by update
    time; on a tie the smallest). One aggregate; Catalyst drops the facts a
    caller does not select.
    """
    action_at = F.col("action_at")
    queue = F.col("queue_id")
    dept = F.col("department_id")
    first_row = F.min(F.when(action_at.isNotNull(), F.struct(action_at.alias("at"), queue.isNotNull().alias("has"),
                                                            queue.alias("queue_id"))))
    first_dept = F.min(F.when(dept.isNotNull(), F.struct(F.col("updated_at").alias("at"), dept.alias("dept"))))
    summary = history.groupBy("ticket_id").agg(
        F.min(F.when(F.col("action").isin(*PICKUP_ACTIONS), action_at)).alias("first_pickup_at"),
        F.max(F.when(F.col("status_id") == F.lit(STATUS_NEW), action_at)).alias("last_new_at"),
        F.max(F.when(F.col("status_id") == F.lit(STATUS_RESOLVED), action_at)).alias("resolved_at"),
        F.min("created_at").alias("logged_created_at"),
        first_row.alias("__first"),
        first_dept.alias("__dept"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    return summary.select(
        "ticket_id", "first_pickup_at", "last_new_at", "resolved_at", "logged_created_at",
        F.col("__first.queue_id").alias("initial_queue_id"),
        F.col("__dept.dept").alias("initial_department_id"), "row_count",
    )


def department_time(history: DataFrame, org_units: DataFrame) -> DataFrame:
    """How long each department held a ticket and how often it came there.

    A ticket's department at an instant is the smallest one logged then. A
    hold starts with the ticket's first department and wherever it changes,
    and lasts until the next hold; the last one lasts until the ticket's
    latest log row of any kind. Every stretch between two instants goes to
    the department it started with, so holds need no merging. A ticket with a
    large part of the log is ordered within hours.
    """
    at = F.col("updated_at")
    instants = history.where("department_id IS NOT NULL").groupBy("ticket_id", "updated_at").agg(
        F.min("department_id").alias("department_id"))
    stretches = with_neighbours(instants, ["ticket_id"], ["updated_at"], {"__before": "department_id"},
                                {"__until": "updated_at"})
    came = F.col("__before").isNull() | (F.col("__before") != F.col("department_id"))
    micros = lambda ts: F.unix_micros(ts.cast("timestamp"))
    # A ticket's last stretch ends with its log, which is added per ticket below.
    held = stretches.groupBy("ticket_id", "department_id").agg(
        F.count_if(came).cast("bigint").alias("holds"),
        F.coalesce(F.sum(micros(F.col("__until")) - micros(at)), F.lit(0)).alias("__held"),
        F.max(F.when(F.col("__until").isNull(), at)).alias("__last_from"))
    ends = history.groupBy("ticket_id").agg(F.max("updated_at").alias("__end"))
    last = F.coalesce(micros(F.col("__end")) - micros(F.col("__last_from")), F.lit(0))
    names = unit_names(org_units, "department", "department_id", "department")
    return held.join(ends, "ticket_id").join(names, "department_id", "left").select(
        "ticket_id", "department_id", "department", "holds",
        F.floor((F.col("__held") + last) / F.lit(1_000_000)).cast("bigint").alias("held_seconds"))


def unit_names(org_units: DataFrame, unit_type: str, id_name: str, name_col: str) -> DataFrame:
    """``(id, name)`` of the org units of one type (queues or departments)."""
    return org_units.filter(F.col("unit_type") == F.lit(unit_type)).select(
        F.col("unit_id").alias(id_name), F.col("name").alias(name_col))


def ticket_milestones(history: DataFrame) -> DataFrame:
    """First pickup, latest 'new' entry, latest resolution and logged creation per ticket."""
    return history_summary(history).select("ticket_id", "first_pickup_at", "last_new_at", "resolved_at",
                                           "logged_created_at")


def initial_queue(history: DataFrame, org_units: DataFrame) -> DataFrame:
    """Queue of each ticket's earliest history row by action time, and its name."""
    first = history_summary(history).select("ticket_id", "initial_queue_id")
    names = unit_names(org_units, "queue", "initial_queue_id", "initial_queue")
    return first.join(names, "initial_queue_id", "left").select("ticket_id", "initial_queue_id", "initial_queue")


def initial_department(history: DataFrame, org_units: DataFrame) -> DataFrame:
    """Each ticket's earliest non-null department by update time, and its name."""
    first = history_summary(history).select("ticket_id", F.col("initial_department_id").alias("department_id"))
    names = unit_names(org_units, "department", "department_id", "department")
    return first.join(names, "department_id", "left").select("ticket_id", "department_id", "department")


# ------------------------------------------------------------------ links


def _known_alert(links: DataFrame) -> F.Column:
    return (F.col("kind") == F.lit("monitor")) & F.col("state").isNotNull() & (F.col("state") != F.lit(UNKNOWN_STATE))


def link_summary(links: DataFrame, with_project: bool = True) -> DataFrame:
    """One row per linked ticket: ``type_rank`` (position in ``TYPE_ORDER`` of
    its first applicable link kind, null if none), ``automation_runs`` and
    ``has_correlation``. A single aggregate over the links."""
    kinds = [k for k in TYPE_ORDER if with_project or k != "project"]
    rank = None
    for i, kind in enumerate(TYPE_ORDER):
        if kind not in kinds:
            continue
        cond = _known_alert(links) if kind == "monitor" else (F.col("kind") == F.lit(kind))
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    return links.groupBy("ticket_id").agg(
        F.min(rank).alias("type_rank"),
        F.count_if(F.col("kind") == F.lit("automation")).cast("bigint").alias("automation_runs"),
        F.max(F.col("kind") == F.lit("correlation")).alias("has_correlation"),
    )


def type_from_rank(rank_col: str = "type_rank") -> F.Column:
    expr = F.lit(DEFAULT_TYPE)
    for i, kind in reversed(list(enumerate(TYPE_ORDER))):
        expr = F.when(F.col(rank_col) == F.lit(i), F.lit(kind)).otherwise(expr)
    return expr


def ticket_types(tickets: DataFrame, links: DataFrame, with_project: bool = True) -> DataFrame:
    """``ticket_type`` of every ticket: the first of calendar, change, problem,
    project, monitor (known-state alert) that it has a link of, else incident."""
    ranks = link_summary(links, with_project).select("ticket_id", "type_rank")
    return tickets.select("ticket_id").join(ranks, "ticket_id", "left").select(
        "ticket_id", type_from_rank().alias("ticket_type"))


def automation_usage(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Automation runs per ticket (every run row counts) and whether it had any."""
    runs = links.filter(F.col("kind") == F.lit("automation")).groupBy("ticket_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("automation_runs"))
    joined = tickets.select("ticket_id").join(runs, "ticket_id", "left")
    n = F.coalesce(F.col("automation_runs"), F.lit(0)).cast("bigint")
    return joined.select("ticket_id", n.alias("automation_runs"), (n > 0).alias("automated"))


def correlation_linked(links: DataFrame) -> DataFrame:
    """Distinct ids of tickets with a correlation link."""
    return links.filter(F.col("kind") == F.lit("correlation")).select("ticket_id").distinct()


def child_counts(tickets: DataFrame) -> DataFrame:
    """``(ticket_id, children)``: how many tickets name each ticket as master."""
    return tickets.filter(F.col("master_ticket_id").isNotNull()).groupBy(
        F.col("master_ticket_id").alias("ticket_id")).agg(F.count(F.lit(1)).cast("bigint").alias("children"))


def incident_families(tickets: DataFrame) -> DataFrame:
    """Tickets that hang together through their masters, as one incident each.

    Links count in both directions and over any distance; circles of masters
    and tickets naming themselves are allowed. A master missing from
    ``tickets`` joins the tickets that name it and isn't counted itself. Only
    families with at least two rows are returned.
    """
    roots = components(tickets.select("ticket_id", "master_ticket_id")).withColumnRenamed("node", "ticket_id")
    members = tickets.join(roots, "ticket_id", "left").withColumn("__root", F.coalesce("root", "ticket_id"))
    families = members.groupBy("__root").agg(
        F.min("ticket_id").alias("family_id"), F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.count_if(~F.col("is_resolved")).cast("bigint").alias("open_tickets"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
    return families.where("tickets > 1").drop("__root")


def correlated_ticket_counts(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Correlation flags per ticket, and for masters the number of tickets
    (any date, open or resolved) naming it as master."""
    linked = correlation_linked(links).withColumn("__linked", F.lit(True))
    base = tickets.select("ticket_id", "master_ticket_id").join(linked, "ticket_id", "left")
    base = base.join(child_counts(tickets), "ticket_id", "left")
    is_corr, is_master = C.correlation_flags("master_ticket_id", "__linked")
    count = F.when(is_master, F.coalesce(F.col("children"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return base.select("ticket_id", is_corr.alias("is_correlated"), is_master.alias("is_master"),
                       count.alias("correlated_count"))


def case_links(links: DataFrame) -> DataFrame:
    """Distinct ``(ticket_id, case_id)`` of case links."""
    return links.filter((F.col("kind") == F.lit("case")) & F.col("ref_id").isNotNull()).select(
        "ticket_id", F.col("ref_id").alias("case_id")).distinct()


def case_correspondence(transactions: DataFrame) -> DataFrame:
    """Per case: updates (``Create``/``Correspond``) and hand-offs (``Give``) on
    the ticket object, each transaction weighing its attachment count, at least 1."""
    weight = F.greatest(F.coalesce(F.size("attachments"), F.lit(0)), F.lit(1)).cast("bigint")
    rows = transactions.filter(F.col("object_type") == F.lit("Ticket"))
    kind = F.col("kind")
    return rows.groupBy("case_id").agg(
        F.sum(F.when(kind.isin("Create", "Correspond"), weight).otherwise(F.lit(0))).cast("bigint").alias("update_count"),
        F.sum(F.when(kind == F.lit("Give"), weight).otherwise(F.lit(0))).cast("bigint").alias("handoff_count"),
    )


def update_handoff_counts(links: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per ticket and linked case: correspondence updates and hand-offs (0 when none)."""
    joined = case_links(links).join(case_correspondence(transactions), "case_id", "left")
    return joined.select("ticket_id", "case_id",
                         F.coalesce("update_count", F.lit(0)).cast("bigint").alias("update_count"),
                         F.coalesce("handoff_count", F.lit(0)).cast("bigint").alias("handoff_count"))


def monitor_alerts(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Every ticket with one row per known-state monitor alert (repeats kept),
    or one row with null host and state when it has none."""
    alerts = links.filter(_known_alert(links)).select("ticket_id", "host", "state")
    return left_join_split_hot_keys(tickets.select("ticket_id"), alerts, ["ticket_id"])


def alert_rows(links: DataFrame) -> DataFrame:
    """``(ticket_id, host)`` of every known-state monitor alert, repeats kept."""
    return links.filter(_known_alert(links)).select("ticket_id", "host")


def alert_hosts(links: DataFrame) -> DataFrame:
    """Distinct ``(ticket_id, host)`` of known-state monitor alerts."""
    return links.filter(_known_alert(links)).select("ticket_id", "host").distinct()


def open_without_correlation(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Open tickets with no correlation link."""
    return tickets.filter(~F.col("is_resolved")).join(correlation_linked(links), "ticket_id", "left_anti")


def without_noise(tickets: DataFrame, org_units: DataFrame, drop_bot_creators: bool = True,
                  creator_col: str = "creator") -> DataFrame:
    """Drop tickets whose case queue is missing or a project queue and,
    optionally, those created by the calendar bot or by nobody. Adds ``queue``."""
    queues = unit_names(org_units, "queue", "queue_id", "queue")
    kept = tickets.join(queues, "queue_id", "inner").filter(~F.lower(F.col("queue")).contains(PROJECT_WORD))
    if drop_bot_creators:
        creator = F.col(creator_col)
        kept = kept.filter(creator.isNotNull() & (creator != F.lit(CALENDAR_BOT)))
    return kept


def enrichment(tickets: DataFrame, staff: DataFrame, accounts: DataFrame) -> DataFrame:
    """Owner and client names, priority label and partner flag per ticket."""
    owners = staff.select(F.col("login_id").alias("owner_id"), C.full_name("first_name", "last_name").alias("owner"))
    clients = accounts.select(F.col("account_id"), F.col("name").alias("client"), "theme_id")
    joined = tickets.join(owners, "owner_id", "left").join(clients, "account_id", "left")
    return joined.select("ticket_id", "owner", "client", "creator", C.priority_label("criticality_id").alias("priority"),
                         C.partner_flag("theme_id").alias("is_partner"))


def response_sla(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Response minutes, the 15-minute SLA flag and the shift of the latest
    'new' entry. Resolved tickets use the stored response time; open
    tickets the time from creation to the latest 'new' entry."""
    last_new = history_summary(history).select("ticket_id", "last_new_at")
    joined = tickets.select("ticket_id", "created_at", "is_resolved", "respond_seconds").join(
        last_new, "ticket_id", "left")
    seconds = F.when(F.col("is_resolved"), F.col("respond_seconds")).otherwise(
        C.seconds_between("created_at", "last_new_at"))
    return joined.select("ticket_id", C.minutes_from_seconds(seconds).alias("respond_min"),
                         C.sla_missed(seconds).alias("miss_sla"),
                         C.shift_of_hour("last_new_at", SHIFTS, DEFAULT_SHIFT).alias("shift_id"))


# ------------------------------------------------------------- weekly log


# Back-office departments whose tickets stay out of the weekly log.
DEFAULT_EXCLUDED_DEPARTMENTS = (
    "Research", "Quality Assurance", "Human Resources", "Finance", "Legal", "Marketing",
    "Executive", "Procurement", "Facilities", "Training", "Account Management", "Billing",
    "Project Office",
)

# Ticket types the weekly log reports on.
LOG_TYPES = ("monitor", "change", "incident")

LOG_COLUMNS = (
    "client", "ticket_type", "case_id", "ticket_id", "master_ticket_id", "automation", "is_correlated",
    "is_master", "correlated_count", "update_count", "handoff_count", "owner", "creator", "priority",
    "subject", "initial_department", "pickup_department", "created_at", "queue", "initial_queue",
    "respond_min", "resolve_min", "miss_sla", "shift_id", "is_partner",
)


@dataclass(frozen=True)
class LogTables:
    tickets: DataFrame
    history: DataFrame
    links: DataFrame
    transactions: DataFrame
    accounts: DataFrame
    staff: DataFrame
    org_units: DataFrame


@dataclass(frozen=True)
class LogOptions:
    as_of: str | dt.date
    excluded_departments: Sequence[str] = field(default=DEFAULT_EXCLUDED_DEPARTMENTS)
    types: Sequence[str] = field(default=LOG_TYPES)
    sla_minutes: int = 15
    weeks: int = 1
    # Adds the Sunday that starts each ticket's week as a leading ``week_start``.
    by_week: bool = False


def ticket_log(tables: LogTables, options: LogOptions) -> DataFrame:
    """The 25-column weekly ticket log of open and resolved tickets created in
    the last full week before ``as_of``, or of several weeks at once.

    Branch rules: open tickets take their response time from the history
    and their pickup department from the owner, and drop tickets with a
    correlation link; resolved tickets take the stored response time and
    their own department, and drop calendar-bot or creator-less tickets.
    Both drop tickets whose case queue is missing or a project queue, need
    a case link and a known client, and keep the listed types outside the
    excluded departments. A ticket appears once per linked case and per
    distinct known-state alert host.
    """
    t = tables
    week = previous_week(t.tickets, options.as_of, weeks=options.weeks)
    # Facts are needed for this week's tickets only. The history and the
    # correspondence are summed up first, partly before their shuffle, so that
    # a ticket or case with very many rows doesn't land in one task.
    week_ids = week.select("ticket_id")
    links = t.links.join(week_ids, "ticket_id", "left_semi")
    history = history_summary(t.history).join(week_ids, "ticket_id", "left_semi")
    cases = case_links(links)
    linked = link_summary(links, with_project=False)
    open_branch = without_noise(week.filter(~F.col("is_resolved")), t.org_units, drop_bot_creators=False)
    open_branch = open_branch.join(linked.filter(F.col("has_correlation")).select("ticket_id"), "ticket_id",
                                   "left_anti")
    resolved_branch = without_noise(week.filter(F.col("is_resolved")), t.org_units, drop_bot_creators=True)
    both = open_branch.unionByName(resolved_branch)

    # Children of a master are counted among tickets of the same branch, any date.
    week_masters = week_ids.select(F.col("ticket_id").alias("master_ticket_id"))
    children = t.tickets.join(week_masters, "master_ticket_id", "left_semi").groupBy(
        F.col("master_ticket_id").alias("ticket_id")).agg(
        F.count_if(~F.col("is_resolved")).cast("bigint").alias("__open_children"),
        F.count_if(F.col("is_resolved")).cast("bigint").alias("__resolved_children"))

    rows = (both.join(linked, "ticket_id", "left")
                .join(history, "ticket_id", "left")
                .join(children, "ticket_id", "left")
                .join(cases, "ticket_id", "inner")
                .join(alert_hosts(links), "ticket_id", "left"))
    rows = rows.join(case_correspondence(t.transactions), "case_id", "left")

    accounts = t.accounts.select("account_id", F.col("name").alias("client"), "theme_id")
    owners = t.staff.select(F.col("login_id").alias("owner_id"),
                            C.full_name("first_name", "last_name").alias("owner"),
                            F.col("department_id").alias("owner_department_id"))
    queue_names = unit_names(t.org_units, "queue", "initial_queue_id", "initial_queue")
    rows = (rows.join(accounts, "account_id", "inner")
                .join(owners, "owner_id", "left")
                .join(queue_names, "initial_queue_id", "left"))
    pickup_id = F.when(F.col("is_resolved"), F.col("department_id")).otherwise(F.col("owner_department_id"))
    rows = rows.withColumn("__pickup_id", pickup_id)
    rows = rows.join(unit_names(t.org_units, "department", "__pickup_id", "pickup_department"), "__pickup_id", "left")
    rows = rows.join(unit_names(t.org_units, "department", "initial_department_id", "initial_department"),
                     "initial_department_id", "left")

    linked_corr = F.coalesce(F.col("has_correlation"), F.lit(False))
    is_corr, is_master = C.correlation_flags("master_ticket_id", linked_corr)
    seconds = F.when(F.col("is_resolved"), F.col("respond_seconds")).otherwise(
        C.seconds_between("created_at", "last_new_at"))
    children_n = F.when(F.col("is_resolved"), F.col("__resolved_children")).otherwise(F.col("__open_children"))
    log = rows.select(
        "client",
        type_from_rank().alias("ticket_type"),
        "case_id", "ticket_id", "master_ticket_id",
        (F.coalesce(F.col("automation_runs"), F.lit(0)) > 0).alias("automation"),
        is_corr.alias("is_correlated"), is_master.alias("is_master"),
        F.when(is_master, F.coalesce(children_n, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
         .alias("correlated_count"),
        F.coalesce("update_count", F.lit(0)).cast("bigint").alias("update_count"),
        F.coalesce("handoff_count", F.lit(0)).cast("bigint").alias("handoff_count"),
        "owner", "creator", C.priority_label("criticality_id").alias("priority"), "subject",
        "initial_department", "pickup_department", "created_at", "queue", "initial_queue",
        C.minutes_from_seconds(seconds).alias("respond_min"),
        C.minutes_from_seconds("resolve_seconds").alias("resolve_min"),
        C.sla_missed(seconds, options.sla_minutes).alias("miss_sla"),
        C.shift_of_hour("last_new_at", SHIFTS, DEFAULT_SHIFT).alias("shift_id"),
        C.partner_flag("theme_id").alias("is_partner"),
    )
    log = log.filter(F.col("ticket_type").isin(*options.types)
                     & ~F.col("initial_department").isin(*options.excluded_departments))
    if options.by_week:
        created = F.to_date("created_at")
        log = log.select(F.date_sub(created, F.dayofweek(created) - 1).alias("week_start"), *LOG_COLUMNS)
    return log


def log_for_export(log: DataFrame) -> DataFrame:
    """The ticket log in export spelling: booleans as ``Yes``/``No`` and a
    missing response time as ``Null``."""
    out = {c: C.flag_text(c) for c in ("automation", "is_correlated", "is_master", "miss_sla", "is_partner")}
    out["respond_min"] = F.coalesce(F.col("respond_min").cast("string"), F.lit("Null"))
    out["created_at"] = F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")
    return log.withColumns(out)
