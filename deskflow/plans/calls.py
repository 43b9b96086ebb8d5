"""Slow-call investigation: who changed status, who was on another call,
and whom the dispatcher tried, for every call at once.

The dispatcher's log lines are free text; the parsers here use Java regular
expressions evaluated inside Spark, one pass over the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators.aggregates import one_row_per_key
from deskflow.operators.joins import range_join
from deskflow.operators.timelines import running_totals

LOOKBACK_MINUTES = 30
DEPARTMENT_PREFIX = "applications"
WORKING_SHIFTS = (1, 2, 3)

ROSTER_PREFIX = "Engineers available:"

# Dispatcher line patterns (Java syntax).
_CALLED_LINE = r"(?s)Calling engineer\(s\):.*\s\(.*\)"
_AFTER_LAST_MARKER = r"(?s)^.*Calling engineer\(s\):(.*)$"
_BEFORE_LAST_GROUP = r"(?s)^(.*)\s\(.*\).*$"
_AVAILABLE = r"Engineers available: \[[^\]]*\] - \{([^}]*)\}"
_BUSY = r"Busy/On Phone \(PBX\) \[[^\]]*\] \{([^}]*)\}"
_IGNORED = r"(?s)Ignored UNALLOCATED numbers: \[[^\]]*\] (.*?)(?:<hr />|$)"
_CONTACTED = r"Currently contacted \[[^\]]*\] \{([^}]*)\}"


def _department_staff(staff: DataFrame, org_units: DataFrame, department_prefix: str,
                      shifts: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Staff who have an availability state and work one of the shifts, and
    the departments whose name starts with the prefix (any case)."""
    departments = org_units.filter((F.col("unit_type") == F.lit("department"))
                                   & F.lower(F.col("name")).startswith(department_prefix.lower())).select(
        F.col("unit_id").alias("department_id"), F.col("name").alias("department"))
    return staff.filter(F.col("availability_id").isNotNull() & F.col("shift_id").isin(*shifts)), departments


def department_engineers(staff: DataFrame, org_units: DataFrame, department_prefix: str = DEPARTMENT_PREFIX,
                         shifts: Sequence[int] = WORKING_SHIFTS) -> DataFrame:
    """Staff of the departments whose name starts with the prefix (any
    case) who have an availability state and work one of the shifts.

    Columns: ``login_id, username, user`` (full name), ``department``.
    """
    eligible, departments = _department_staff(staff, org_units, department_prefix, shifts)
    return eligible.join(departments, "department_id", "inner").select(
        "login_id", "username", C.full_name("first_name", "last_name").alias("user"), "department")


def of_department_engineers(rows: DataFrame, staff: DataFrame, org_units: DataFrame,
                            department_prefix: str = DEPARTMENT_PREFIX,
                            shifts: Sequence[int] = WORKING_SHIFTS) -> DataFrame:
    """The rows whose ``login_id`` is one of ``department_engineers``.

    Spark takes an inner join for as large as the product of its sides, so
    ``department_engineers`` seems too large to broadcast. A semi-join seems no
    larger than ``staff``; while that is small, other people's rows are dropped
    where they are read, before any shuffle.
    """
    eligible, departments = _department_staff(staff, org_units, department_prefix, shifts)
    logins = eligible.join(departments, "department_id", "left_semi").select("login_id")
    return rows.join(logins, "login_id", "left_semi")


def status_changes_before_call(calls: DataFrame, availability: DataFrame, engineers: DataFrame,
                               minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """For every bridged call, the department's status changes from
    ``minutes`` before queueing until bridging, both ends included.

    One row per call and change time; changes of several people at the same
    instant keep the smallest ``(user, status, department)``. That choice is
    the same for every call, so it is made before changes meet calls, and the
    pairs, by far the most rows, are never shuffled.
    """
    changes = availability.join(engineers.select("login_id", "user", "department"), "login_id", "inner").select(
        "changed_at", "user", "status", "department")
    changes = one_row_per_key(changes, ["changed_at"], [])
    since = F.col("queued_at") - F.expr(f"INTERVAL {minutes} MINUTES")
    windows = calls.select("call_id", since.alias("since"), F.col("bridged_at").alias("until")).dropna(
        subset=["since", "until"])
    # Where a call is listed more than once, each window starts after the earlier ones.
    earlier = Window.partitionBy("call_id").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    after = F.max("until").over(earlier) + F.expr("INTERVAL 1 MICROSECOND")
    windows = windows.select("call_id", F.greatest("since", after).alias("since"), "until")
    pairs = range_join(windows, changes, F.col("since"), F.col("until"), F.col("changed_at"), bucket_seconds=minutes * 60)
    return pairs.select("call_id", "changed_at", "user", "status", "department")


def calls_before_call(calls: DataFrame, engineers: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """For every call, the department's calls that started in the ``minutes``
    up to its queueing (both ends included; the call itself may pair)."""
    anchors = calls.select("call_id", F.col("queued_at").alias("anchor_queued_at"))
    others = calls.join(engineers.select("login_id", "username"), "login_id", "inner").select(
        F.col("call_id").alias("other_call_id"), "username", "started_at", "ended_at")
    lo = F.col("anchor_queued_at") - F.expr(f"INTERVAL {minutes} MINUTES")
    pairs = range_join(anchors, others, lo, F.col("anchor_queued_at"), F.col("started_at"),
                       bucket_seconds=minutes * 60)
    return pairs.select("call_id", "other_call_id", "username", "started_at", "ended_at", "anchor_queued_at")


def _is_dispatch_line(text: Column) -> Column:
    lower = F.lower(text)
    return lower.contains("calling") | lower.startswith("engineers")


def call_dispatch_history(calls: DataFrame, call_log: DataFrame, availability: DataFrame,
                          engineers: DataFrame) -> DataFrame:
    """For calls answered by the department's engineers who have an
    availability history, their distinct dispatcher lines about calling or
    available engineers, each with its first time."""
    with_history = availability.select("login_id").distinct()
    answered = calls.join(engineers.select("login_id", "username"), "login_id", "inner").join(
        with_history, "login_id", "left_semi")
    lines = call_log.filter(_is_dispatch_line(F.col("text"))).groupBy("call_id", "text").agg(
        F.min("event_at").alias("first_event_at"))
    return lines.join(answered, "call_id", "inner").select(
        "call_id", "text", "first_event_at", "username", "account_id", "caller_number", "login_id", "status",
        "queued_at")


def is_called_line(text: Column) -> Column:
    return text.rlike(_CALLED_LINE)


def called_names(text: Column) -> Column:
    """Text after the last calling marker, up to the last whitespace that
    opens a parenthesised group; not trimmed or split."""
    after = F.regexp_extract(text, _AFTER_LAST_MARKER, 1)
    return F.when(is_called_line(text) & after.rlike(_BEFORE_LAST_GROUP),
                  F.regexp_extract(after, _BEFORE_LAST_GROUP, 1))


def engineers_called(call_log: DataFrame) -> DataFrame:
    """The called names of every dispatcher line that calls engineers."""
    text = F.col("text")
    return call_log.filter(is_called_line(text)).select("log_id", "call_id", "event_at",
                                                          called_names(text).alias("called"))


def _section_names(text: Column, pattern: str) -> Column:
    return C.names_in(F.regexp_extract(text, pattern, 1))


def roster_lists(text: Column) -> dict[str, Column]:
    """Sorted name lists of a roster line's available, busy-on-phone,
    ignored and contacted sections (an empty or absent section gives [])."""
    return {
        "available": _section_names(text, _AVAILABLE),
        "busy": _section_names(text, _BUSY),
        "ignored": _section_names(text, _IGNORED),
        "contacted": _section_names(text, _CONTACTED),
    }


def is_roster_line(text: Column) -> Column:
    return text.startswith(ROSTER_PREFIX)


def dispatch_rosters(call_log: DataFrame) -> DataFrame:
    """Every roster line with its four sorted name lists."""
    text = F.col("text")
    lists = roster_lists(text)
    return call_log.filter(is_roster_line(text)).select(
        "log_id", "call_id", "event_at", *[v.alias(k) for k, v in lists.items()])


def dispatch_summary(call_log: DataFrame, slots: int = 4) -> DataFrame:
    """Per call, ``slots`` aligned rows: the k-th newest called names and the
    k-th newest available, busy and ignored rosters (null when fewer).

    Repeated lines collapse first (each keeps its earliest time). Ranking
    keeps only the newest ``slots`` entries per call and kind, which Spark
    applies as a partial limit before the shuffle, so a call with a huge log
    never gathers it in one task.
    """
    text = F.col("text")
    distinct = call_log.filter(is_called_line(text) | is_roster_line(text)).groupBy("call_id", "text").agg(
        F.min("event_at").alias("event_at"))
    kinds = F.array_compact(F.array(F.when(is_called_line(text), F.lit("called")),
                                    F.when(is_roster_line(text), F.lit("roster"))))
    entries = distinct.withColumn("kind", F.explode(kinds))
    newest = Window.partitionBy("call_id", "kind").orderBy(F.desc("event_at"), F.asc("text"))
    ranked = entries.withColumn("slot", F.row_number().over(newest)).filter(F.col("slot") <= slots)
    lists = roster_lists(text)
    roster = F.struct(lists["available"].alias("available"), lists["busy"].alias("busy"),
                      lists["ignored"].alias("ignored"))
    kind = F.col("kind")
    # At most ``slots`` entries per call and kind remain, so the maps are small.
    per_call = ranked.groupBy("call_id").agg(
        F.map_from_entries(F.collect_list(F.when(kind == F.lit("called"),
                                                 F.struct("slot", called_names(text))))).alias("__called"),
        F.map_from_entries(F.collect_list(F.when(kind == F.lit("roster"),
                                                 F.struct("slot", roster)))).alias("__roster"))
    slot = F.col("slot")
    return per_call.withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(slots)))).select(
        "call_id", slot.cast("int").alias("slot"),
        F.try_element_at("__called", slot).alias("called"),
        F.try_element_at("__roster", slot).getField("available").alias("available"),
        F.try_element_at("__roster", slot).getField("busy").alias("busy"),
        F.try_element_at("__roster", slot).getField("ignored").alias("ignored"))


# Answer-speed target in seconds, as on the KPI scorecard.
ASA_TARGET_SECONDS = 30


def _answer_speed_by(calls: DataFrame, keys: Sequence[Column], target_seconds: int) -> DataFrame:
    status = F.upper(F.col("status"))
    answered = (status == F.lit("ANSWERED")) & F.col("bridged_at").isNotNull()
    wait = F.when(answered, F.timestamp_diff("SECOND", F.col("queued_at"), F.col("bridged_at")))
    return calls.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count_if(status == F.lit("ANSWERED")).cast("bigint").alias("answered"),
        F.count_if(status == F.lit("ABANDONED")).cast("bigint").alias("abandoned"),
        F.count_if(status == F.lit("VOICEMAIL")).cast("bigint").alias("voicemail"),
        F.avg(wait).alias("asa_sec"),
        F.max(wait).cast("bigint").alias("longest_wait_sec"),
        F.count_if(wait > F.lit(target_seconds)).cast("bigint").alias("slow_answers"),
    )


def answer_speed(calls: DataFrame, target_seconds: int = ASA_TARGET_SECONDS) -> DataFrame:
    """Per queueing date and hotline: calls, answered, abandoned and voicemail
    counts (status in any case), the average and longest wait from queueing
    to bridging of answered calls, and how many answered calls waited longer
    than the target."""
    return _answer_speed_by(calls, [F.to_date("queued_at").alias("date"), F.col("hotline_id")], target_seconds)


def answer_speed_by_hour(calls: DataFrame, target_seconds: int = ASA_TARGET_SECONDS) -> DataFrame:
    """The measures of ``answer_speed`` per weekday and hour of queueing and
    hotline, over every loaded week: when in the week calls wait longest.

    ``weekday`` is the English day name and ``day_no`` its place from Sunday
    (1) to Saturday (7), for calendar ordering; ``hour`` is 0 to 23.
    """
    queued = F.col("queued_at")
    keys = [F.dayofweek(queued).alias("day_no"), C.weekday_name(queued).alias("weekday"),
            F.hour(queued).alias("hour"), F.col("hotline_id")]
    return _answer_speed_by(calls, keys, target_seconds)


def engineer_call_load(calls: DataFrame, staff: DataFrame) -> DataFrame:
    """Per queueing date and answering login: its calls, how many it
    answered (status in any case), and the talk time from bridging to the
    end of answered calls whose end is known (total, mean and longest).

    Calls are aggregated per login and day before the staff names are
    attached, so the join sees one row per engineer-day.
    """
    answered = F.upper(F.col("status")) == F.lit("ANSWERED")
    talk = F.when(answered, F.timestamp_diff("SECOND", F.col("bridged_at"), F.col("ended_at")))
    load = calls.filter(F.col("login_id").isNotNull()).groupBy(
        F.to_date("queued_at").alias("date"), "login_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count_if(answered).cast("bigint").alias("answered"),
        F.sum(talk).cast("bigint").alias("talk_sec"),
        F.avg(talk).alias("avg_talk_sec"),
        F.max(talk).cast("bigint").alias("longest_talk_sec"),
    )
    names = staff.select("login_id", "username", C.full_name("first_name", "last_name").alias("user"))
    return load.join(names, "login_id", "left").select(
        "date", "login_id", "username", "user", "calls", "answered", "talk_sec", "avg_talk_sec",
        "longest_talk_sec")


def slow_call_review(calls: DataFrame, call_log: DataFrame, availability: DataFrame, engineers: DataFrame,
                     slow_seconds: int = ASA_TARGET_SECONDS, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Why slowly answered calls waited: one row per call bridged more than
    ``slow_seconds`` after queueing.

    ``status_changes`` counts the department's distinct status changes from
    ``minutes`` before queueing until bridging, ``department_calls`` its other
    calls started from then until queueing (all bounds included). Both are
    differences of two running totals over the events, so no pairs of calls
    and events are made and a busy half hour costs no more than its events.
    ``engineers_called`` and ``available_engineers`` come from the
    dispatcher's log: distinct called names, and the length of the available
    list in the latest roster line.
    """
    queued, bridged, started = F.col("queued_at"), F.col("bridged_at"), F.col("started_at")
    micros = lambda ts: F.unix_micros(ts.cast("timestamp"))
    since = queued - F.expr(f"INTERVAL {minutes} MINUTES")
    ours = engineers.select("login_id", F.lit(True).alias("ours"))
    known = calls.join(ours, "login_id", "left")
    slow = known.where(micros(bridged) - micros(queued) > slow_seconds * 1_000_000)

    # One time line of events and of questions about them. A question before a
    # window comes ahead of the events of its instant, the others after them.
    def entry(at: Column, place: int, change: int = 0, call: int = 0, call_id: Column | None = None) -> Column:
        return F.struct(at.alias("at"), F.lit(place).alias("place"), F.lit(change).alias("change"),
                        F.lit(call).alias("call"), (F.lit(None) if call_id is None else call_id).cast("bigint").alias("call_id"))

    before, event, until_queued, until_bridged = range(4)
    call_id = F.col("call_id")
    changes = availability.join(ours, "login_id", "left_semi").select("login_id", "status", "changed_at").distinct()
    entries = [changes.select(F.inline(F.array(entry(F.col("changed_at"), event, change=1)))),
               known.where("ours").select(F.inline(F.array(entry(started, event, call=1)))),
               slow.select(F.inline(F.array(entry(since, before, call_id=call_id),
                                            entry(queued, until_queued, call_id=call_id),
                                            entry(bridged, until_bridged, call_id=call_id))))]
    timeline = entries[0].unionByName(entries[1]).unionByName(entries[2]).where("at IS NOT NULL")
    totals = running_totals(timeline, [], ["at", "place"], {"changes": "change", "calls": "call"})
    place = F.col("place")
    counts = totals.where(place != event).groupBy("call_id").agg(
        F.sum(F.when(place == until_bridged, F.col("changes")).when(place == before, -F.col("changes"))).alias("changes"),
        F.sum(F.when(place == until_queued, F.col("calls")).when(place == before, -F.col("calls"))).alias("calls"))
    itself = F.when(F.col("ours") & started.between(since, queued), F.lit(1)).otherwise(F.lit(0))

    called = engineers_called(call_log).groupBy("call_id").agg(F.count_distinct("called").alias("engineers_called"))
    rosters = call_log.where(is_roster_line(F.col("text"))).groupBy("call_id").agg(
        F.max_by("text", F.struct("event_at", "log_id")).alias("roster"))
    found = slow.join(counts, "call_id").join(called, "call_id", "left").join(rosters, "call_id", "left")
    return found.select(
        "call_id", "hotline_id", "account_id", "queued_at",
        F.floor((micros(bridged) - micros(queued)) / F.lit(1_000_000)).cast("bigint").alias("wait_seconds"),
        F.col("changes").cast("bigint").alias("status_changes"),
        (F.col("calls") - itself).cast("bigint").alias("department_calls"),
        F.coalesce("engineers_called", F.lit(0)).cast("bigint").alias("engineers_called"),
        F.when(F.col("roster").isNotNull(), F.size(roster_lists(F.col("roster"))["available"])).cast("bigint")
         .alias("available_engineers"))
