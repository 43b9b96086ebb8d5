"""Hand-computed cases for the rules that define reported numbers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators.aggregates import set_overlaps
from deskflow.plans import calls as K
from deskflow.plans import exports as X
from deskflow.plans import reports as R
from deskflow.plans import scorecards as S
from deskflow.plans import tickets as T
from deskflow.sources.exports import typed

TS = dt.datetime


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_sla_boundary(spark):
    df = spark.createDataFrame([(899,), (900,), (None,)], "s bigint")
    assert [r[0] for r in df.select(C.sla_missed("s")).collect()] == [False, True, False]


def test_shift_of_latest_new_entry(spark):
    df = spark.createDataFrame([(TS(2024, 1, 1, 6),), (TS(2024, 1, 1, 14),), (TS(2024, 1, 1, 23),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(C.shift_of_hour("t", T.SHIFTS, T.DEFAULT_SHIFT)).collect()]
    assert got == [1, 2, 2, 2]


def test_full_name_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ann", "Birch"), ("Ann", None)], "f string, l string")
    assert [r[0] for r in df.select(C.full_name("f", "l")).collect()] == ["Ann Birch", None]


def test_priority_and_partner(spark):
    df = spark.createDataFrame([(3, 3), (None, None), (1, 2)], "c bigint, theme bigint")
    got = rows(df.select(C.priority_label("c"), C.partner_flag("theme")))
    assert got == [("P3", True), ("POther", False), ("P1", False)]


def test_truncated_and_nearest_hour(spark):
    df = spark.createDataFrame([(TS(2024, 1, 1, 0, 30),), (TS(2024, 1, 1, 1, 30),), (TS(2024, 1, 1, 23, 45),)],
                               "t timestamp_ntz")
    got = rows(df.select(C.weekday_name("t"), C.nearest_hour("t"), C.truncated_hour("t")))
    assert got == [("Monday", "00:00", "00:00"), ("Monday", "02:00", "01:00"), ("Monday", "00:00", "23:00")]


def test_export_time_formats(spark):
    df = spark.createDataFrame([("2024-05-06 08:54:07",), ("05/06/2024 08:54",), ("n/a",), ("2024-02-30 00:00:00",),
                                ("5/6/2024 08:54",), (None,)], "s string")
    got = [r[0] for r in df.select(C.parse_export_time("s")).collect()]
    assert got == [TS(2024, 5, 6, 8, 54, 7), TS(2024, 5, 6, 8, 54), None, None, None, None]


def test_split_date_time_any_year(spark):
    df = spark.createDataFrame([("e", 1, 7, "2017-01-01 23:45:00")], "export_file string, row_no bigint, "
                               "ticket_id bigint, created_at string")
    assert rows(X.split_created_date_time(df), "created_date", "created_time") == [("01-01-2017", "23:45:00")]


def test_decimal_text(spark):
    df = spark.createDataFrame([("1.5",), ("-2",), ("NaN",), ("n/a",), ("",), ("-",), ("Null",), (None,)], "s string")
    assert [r[0] for r in df.select(C.parse_decimal("s")).collect()] == [1.5, -2.0, None, None, None, None, None, None]


def test_names_sorted_with_duplicates(spark):
    df = spark.createDataFrame([("{Cy Dale (cdale) (1),Ann Birch (ab) (2),Ann Birch (ab) (2)}",), ("",)], "s string")
    got = [r[0] for r in df.select(C.names_in("s")).collect()]
    assert got == [["Ann Birch", "Ann Birch", "Cy Dale"], []]


def _log(spark, data):
    schema = ("client string, owner string, shift_id bigint, automation string, miss_sla string, "
              "created_at string, respond_min string, resolve_min string")
    return typed(spark.createDataFrame(data, schema))


def test_daily_misses_drop_days_without_classified_miss(spark):
    log = _log(spark, [
        ("a", "Eve Moss", 1, "No", "No", "2024-01-01 10:00:00", "1", "1"),
        ("a", "Eve Moss", 1, "No", "Yes", "2024-01-02 10:00:00", "20", "1"),
        ("a", None, 1, "No", "Yes", "2024-01-02 11:00:00", "20", "1"),
    ])
    got = rows(R.daily_misses_by_owner_kind(log), "date", "tickets", "engineer_misses", "bot_misses")
    assert got == [(dt.date(2024, 1, 2), 2, 1, 0)]


def test_engineer_misses_count_ownerless_not_bots(spark):
    log = _log(spark, [
        ("a", "prod runner", 1, "No", "Yes", "2024-01-02 10:00:00", "20", "1"),
        ("a", None, 1, "No", "Yes", "2024-01-02 11:00:00", "20", "1"),
    ])
    assert rows(R.engineer_misses_by_day_client(log), "client", "misses") == [("a", 1)]


def test_sla_outcome_total_over_all_clients(spark):
    log = _log(spark, [
        ("a", "x y", 1, "No", "No", "2024-01-02 10:00:00", "1", "1"),
        ("a", "x y", 1, "No", "No", "2024-01-02 10:00:00", "1", "1"),
        ("b", "x y", 1, "No", "Yes", "2024-01-02 10:00:00", "1", "1"),
    ])
    got = sorted(rows(R.sla_outcome_by_client(log), "client", "met", "missed", "total"))
    assert got == [("a", 2, 0, 3), ("b", 0, 1, 3)]


def test_client_scorecard_means_do_not_pool(spark):
    exports = spark.createDataFrame([("Orbis One", "10", "100", "No"), ("Orbis Two", "Null", "200", "Yes")],
                                    "client string, respond_min string, resolve_min string, miss_sla string")
    got = {r[0]: tuple(r[1:]) for r in R.client_scorecard(exports, ["Orbis", "Zzz"]).collect()}
    assert got == {"Orbis": (5.0, 150.0, 1), "Zzz": (None, None, 0)}


def test_workload_band_edges(spark):
    df = spark.createDataFrame([(n,) for n in (20, 21, 40, 41, 60, 61)], "n bigint")
    got = [r[0] for r in df.select(R.band_of("n")).collect()]
    assert got == ["green", "yellow", "yellow", "orange", "orange", "red"]


def test_kpi_status_thresholds(spark):
    cards = spark.createDataFrame(
        [("t", dt.date(2024, 1, 7), "p", "d", s, "1", "1", "0", "2", "0", a, "0", "0", "10")
         for s, a in (("7", "30"), ("6.9", "31"), ("n/a", "NaN"))],
        "team string, report_date date, platform string, department string, score string, respond_min string, "
        "resolve_min string, sla_misses string, qos string, stale_tickets string, asa_sec string, "
        "ticket_variance string, asa_variance string, ar_pct string")
    status = S.kpi_status(cards)
    assert [r[0] for r in status.filter(F.col("metric") == "score").select("status").collect()] == \
        ["green", "red", "green"]
    assert [r[0] for r in status.filter(F.col("metric") == "asa_sec").select("status").collect()] == \
        ["green", "red", "green"]


def test_match_substitute_and_replace_where(spark):
    df = spark.createDataFrame([("Wednesday",), ("Friday",), (None,)], "day string")
    assert rows(X.match_substitute(df, "day", "Wed.*", "None left")) == [("None left",)]
    assert rows(X.replace_where(df, "day", "Wed.*", "None left")) == [("None left",), ("Friday",), (None,)]


def test_segments_may_overlap(spark):
    df = spark.createDataFrame([("Key Orbis Ltd",), ("Nobody",), (None,)], "client string")
    got = sorted(rows(R.segment_clients(df, {"key": "Key", "companies": "Ltd"}), "segment"))
    assert got == [("companies",), ("key",)]


def _links(spark, data):
    return spark.createDataFrame(data, "ticket_id bigint, kind string, ref_id bigint, host string, state string")


def test_monitor_alert_rows(spark):
    tickets = spark.createDataFrame([(1,), (2,), (3,)], "ticket_id bigint")
    links = _links(spark, [(1, "monitor", None, "a", "CRITICAL"), (1, "monitor", None, "a", "OK"),
                           (1, "monitor", None, "b", "WARNING"), (2, "monitor", None, "c", "UNKNOWN"),
                           (2, "case", 9, None, None)])
    got = sorted(rows(T.monitor_alerts(tickets, links), "ticket_id", "host"), key=str)
    assert got == [(1, "a"), (1, "a"), (1, "b"), (2, None), (3, None)]
    assert sorted(rows(T.alert_hosts(links))) == [(1, "a"), (1, "b")]


def test_ticket_type_first_match_wins(spark):
    tickets = spark.createDataFrame([(1,), (2,), (3,), (4,)], "ticket_id bigint")
    links = _links(spark, [(1, "change", None, None, None), (1, "monitor", None, "h", "OK"),
                           (2, "calendar", None, None, None), (2, "change", None, None, None),
                           (3, "monitor", None, "h", "UNKNOWN"), (9, "calendar", None, None, None)])
    got = dict(rows(T.ticket_types(tickets, links)))
    assert got == {1: "change", 2: "calendar", 3: "incident", 4: "incident"}


def test_update_count_weighs_attachments(spark):
    links = _links(spark, [(1, "case", 10, None, None)])
    tx = spark.createDataFrame([(10, "Ticket", "Create", None), (10, "Ticket", "Correspond", ["a", "b", "c"]),
                                (10, "Ticket", "Give", []), (10, "Queue", "Give", ["x"])],
                               "case_id bigint, object_type string, kind string, attachments array<string>")
    assert rows(T.update_handoff_counts(links, tx), "update_count", "handoff_count") == [(4, 1)]


def _history(spark, data):
    return spark.createDataFrame(data, "ticket_id bigint, status_id bigint, queue_id bigint, department_id bigint, "
                                       "action string, action_at timestamp_ntz, updated_at timestamp_ntz, "
                                       "created_at timestamp_ntz")


def test_respond_minutes_use_latest_new_entry(spark):
    tickets = spark.createDataFrame([(1, TS(2024, 1, 1, 10), False, None)],
                                    "ticket_id bigint, created_at timestamp_ntz, is_resolved boolean, "
                                    "respond_seconds bigint")
    hist = _history(spark, [(1, 1, None, None, "x", TS(2024, 1, 1, 10, 1), TS(2024, 1, 1, 10, 1), None),
                            (1, 1, None, None, "x", TS(2024, 1, 1, 10, 20), TS(2024, 1, 1, 10, 20), None)])
    assert rows(T.response_sla(tickets, hist), "respond_min", "miss_sla", "shift_id") == [(20.0, True, 1)]


def test_initial_queue_keeps_null_and_department_skips_null(spark):
    t0, t1 = TS(2024, 1, 1, 9), TS(2024, 1, 1, 10)
    hist = _history(spark, [(1, 1, None, None, "a", t0, t0, None), (1, 1, 105, 4, "b", t1, t1, None),
                            (2, 1, 107, None, "a", t0, t0, None), (2, 1, None, None, "a", t0, t0, None)])
    units = spark.createDataFrame([(105, "queue", "Q5"), (107, "queue", "Q7"), (4, "department", "D4")],
                                  "unit_id bigint, unit_type string, name string")
    assert sorted(rows(T.initial_queue(hist, units))) == [(1, None, None), (2, None, None)]
    assert sorted(rows(T.initial_department(hist, units)), key=str) == [(1, 4, "D4"), (2, None, None)]


def test_status_changes_window_and_ties(spark):
    calls = spark.createDataFrame([(1, TS(2024, 1, 1, 10), TS(2024, 1, 1, 10, 2))],
                                  "call_id bigint, queued_at timestamp_ntz, bridged_at timestamp_ntz")
    avail = spark.createDataFrame([(7, "Busy", TS(2024, 1, 1, 9, 29, 59)), (7, "Busy", TS(2024, 1, 1, 9, 30)),
                                   (8, "Available", TS(2024, 1, 1, 9, 30)), (8, "Busy", TS(2024, 1, 1, 10, 2))],
                                  "login_id bigint, status string, changed_at timestamp_ntz")
    engineers = spark.createDataFrame([(7, "ua", "Ann Birch", "Apps"), (8, "ub", "Cy Dale", "Apps")],
                                      "login_id bigint, username string, user string, department string")
    got = sorted(rows(K.status_changes_before_call(calls, avail, engineers), "changed_at", "user"))
    assert got == [(TS(2024, 1, 1, 9, 30), "Ann Birch"), (TS(2024, 1, 1, 10, 2), "Cy Dale")]


def test_calls_before_call_window(spark):
    calls = spark.createDataFrame([
        (1, 7, TS(2024, 1, 1, 10), TS(2024, 1, 1, 9, 59, 55), TS(2024, 1, 1, 10, 5)),
        (2, 7, TS(2024, 1, 1, 9, 20), TS(2024, 1, 1, 9, 20), TS(2024, 1, 1, 10, 5)),
        (3, 7, TS(2024, 1, 1, 9, 40), TS(2024, 1, 1, 9, 40), TS(2024, 1, 1, 9, 45)),
    ], "call_id bigint, login_id bigint, queued_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz")
    engineers = spark.createDataFrame([(7, "ua", "Ann Birch", "Apps")],
                                      "login_id bigint, username string, user string, department string")
    got = sorted(rows(K.calls_before_call(calls, engineers).filter("call_id = 1"), "other_call_id"))
    assert got == [(1,), (3,)]


# A dispatcher roster line with invented names, in the log's layout.
ROSTER = ("Engineers available: [2] - {Cy Dale (cdale) (1002),Ann Birch (abirch) (1001)} <hr />"
          "Busy/Checked_In on desk: [0] {} <hr />Busy/On Phone (PBX) [1] {Eli Fern (efern) (1003)} <hr />"
          "Ignored UNALLOCATED numbers: [1] Gus Hale (ghale) (1004) <hr />Currently contacted [0] {} <hr />")


def test_roster_and_called_parsing(spark):
    log = spark.createDataFrame([(1, 5, TS(2024, 1, 1), ROSTER), (2, 5, TS(2024, 1, 1), "Calling engineer(s): Ann Birch (1001)"),
                                 (3, 5, TS(2024, 1, 1), "calling engineer(s): retry in 5s")],
                                "log_id bigint, call_id bigint, event_at timestamp_ntz, text string")
    rosters = K.dispatch_rosters(log).collect()
    assert [(r.available, r.busy, r.ignored, r.contacted) for r in rosters] == \
        [(["Ann Birch", "Cy Dale"], ["Eli Fern"], ["Gus Hale"], [])]
    assert rows(K.engineers_called(log), "log_id", "called") == [(2, " Ann Birch")]


def test_dispatch_summary_four_slots(spark):
    lines = [(i, 5, TS(2024, 1, 1, 10, i), f"Calling engineer(s): Name{chr(65 + i)} X (1)") for i in range(5)]
    lines += [(10, 5, TS(2024, 1, 1, 9), ROSTER), (11, 5, TS(2024, 1, 1, 9, 1), ROSTER.replace("Cy Dale", "Di Eck"))]
    log = spark.createDataFrame(lines, "log_id bigint, call_id bigint, event_at timestamp_ntz, text string")
    got = sorted(K.dispatch_summary(log).collect(), key=lambda r: r.slot)
    assert [r.slot for r in got] == [1, 2, 3, 4]
    assert got[0].called == " NameE X"
    assert got[0].available == ["Ann Birch", "Di Eck"] and got[1].available == ["Ann Birch", "Cy Dale"]
    assert got[2].available is None and got[3].available is None


def test_small_sheet_operators(spark):
    df = spark.createDataFrame([("Orbis One", "Support", 1), ("Velt Two", "support desk", 2), (None, None, 3)],
                               "client string, dept string, id int")
    assert X.select_by_header(df, "de") == "dept"
    assert X.select_by_header(df, "id", exact=True) == "id"
    assert [r.id for r in X.exclude_clients(df, ["Orbis", "Zed"]).collect()] == [2, 3]
    assert [r.id for r in X.filter_like(df, "dept", ["Support%"]).collect()] == [1, 2]
    assert [r.id for r in X.filter_like(df, "dept", ["%"]).collect()] == [1, 2]
    assert [tuple(r) for r in X.match_replace(df, "client", "Velt", "V").collect()] == [("V", "support desk", 2)]
    overlaps = set_overlaps(df, {"late": F.col("id") > 1, "named": F.col("client").isNotNull(), "none": F.lit(False)})
    assert sorted(tuple(r) for r in overlaps.collect()) == [
        ("late", "named", 2, 2, 1), ("late", "none", 2, 0, 0), ("named", "none", 2, 0, 0)]
    days = spark.createDataFrame([("Monday",), ("Sunday",), ("Saturday",)], "d string")
    assert [r.d for r in X.order_by_calendar(days, "d", weekdays=True).collect()] == ["Sunday", "Monday", "Saturday"]


def test_projection_and_mean_pivot(spark):
    from deskflow.operators.aggregates import pivot_mean
    df = spark.createDataFrame([("d1", "Alpha", 2.0), ("d1", "Alpha", None), ("d1", "Beta", 4.0), ("d2", "Beta", 1.0)],
                               "day string, platform string, score double")
    got = sorted(tuple(r) for r in pivot_mean(df, ["day"], "platform", ["Alpha", "Beta"], "score").collect())
    assert got == [("d1", 2.0, 4.0), ("d2", None, 1.0)]
    projected = X.project_columns(df, {"platform": "site"}, {"team": "apps"})
    assert projected.columns == ["team", "site"] and projected.first().team == "apps"


def test_replace_below_and_union_by_name(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,)], "v double")
    assert [r.v for r in X.replace_below(df, "v", 2.0, 0.0).collect()] == [0.0, 5.0, None]
    assert [r.v for r in X.replace_below(df, "v", 2.0, F.col("v") * 10).collect()] == [10.0, 5.0, None]
    a = spark.createDataFrame([(1, "x")], "id int, note string")
    b = spark.createDataFrame([("y", 2, True)], "note string, id int, extra boolean")
    got = [tuple(r) for r in X.union_by_name([a, b]).collect()]
    assert got == [(1, "x", None), (2, "y", True)]


def test_answer_speed_by_hour_counts_and_waits(spark):
    # 2024-03-03 is a Sunday; 2024-03-04 a Monday.
    calls = spark.createDataFrame([
        (1, 7, "ANSWERED", TS(2024, 3, 3, 9, 0, 0), TS(2024, 3, 3, 9, 0, 20)),
        (2, 7, "answered", TS(2024, 3, 3, 9, 59, 59), TS(2024, 3, 3, 10, 0, 44)),
        (3, 7, "ANSWERED", TS(2024, 3, 3, 9, 30, 0), None),
        (4, 7, "ABANDONED", TS(2024, 3, 3, 9, 10, 0), None),
        (5, 7, "VOICEMAIL", TS(2024, 3, 4, 9, 10, 0), None),
        (6, 8, "ANSWERED", TS(2024, 3, 3, 9, 5, 0), TS(2024, 3, 3, 9, 5, 31)),
    ], "call_id bigint, hotline_id bigint, status string, queued_at timestamp_ntz, bridged_at timestamp_ntz")
    got = sorted(rows(K.answer_speed_by_hour(calls)))
    assert got == [
        (1, "Sunday", 9, 7, 4, 3, 1, 0, 32.5, 45, 1),
        (1, "Sunday", 9, 8, 1, 1, 0, 0, 31.0, 31, 1),
        (2, "Monday", 9, 7, 1, 0, 0, 1, None, None, 0),
    ]


def test_engineer_call_load_talk_time(spark):
    calls = spark.createDataFrame([
        (1, 21, "ANSWERED", TS(2024, 3, 3, 9), TS(2024, 3, 3, 9, 0, 10), TS(2024, 3, 3, 9, 5, 10)),
        (2, 21, "answered", TS(2024, 3, 3, 11), TS(2024, 3, 3, 11, 0, 5), None),
        (3, 21, "VOICEMAIL", TS(2024, 3, 3, 12), None, TS(2024, 3, 3, 12, 1)),
        (4, None, "ANSWERED", TS(2024, 3, 3, 13), TS(2024, 3, 3, 13, 0, 5), TS(2024, 3, 3, 13, 1)),
        (5, 99, "ANSWERED", TS(2024, 3, 4, 9), TS(2024, 3, 4, 9, 0, 1), TS(2024, 3, 4, 9, 0, 31)),
    ], "call_id bigint, login_id bigint, status string, queued_at timestamp_ntz, bridged_at timestamp_ntz, "
       "ended_at timestamp_ntz")
    staff = spark.createDataFrame([(21, "ann", "Ann", "Birch")],
                                  "login_id bigint, username string, first_name string, last_name string")
    got = sorted(rows(K.engineer_call_load(calls, staff)))
    assert got == [
        (dt.date(2024, 3, 3), 21, "ann", "Ann Birch", 3, 2, 300, 300.0, 300),
        (dt.date(2024, 3, 4), 99, None, None, 1, 1, 30, 30.0, 30),
    ]


def test_daily_backlog_carries_open_tickets(spark):
    from deskflow.plans.backlog import daily_backlog
    tickets = spark.createDataFrame([
        (1, 5, TS(2024, 3, 3, 10), True, 86400 * 2),
        (2, 5, TS(2024, 3, 3, 23), False, None),
        (3, 5, TS(2024, 3, 4, 8), True, None),
        (4, None, TS(2024, 3, 4, 9), True, 60),
    ], "ticket_id bigint, department_id bigint, created_at timestamp_ntz, is_resolved boolean, "
       "resolve_seconds bigint")
    units = spark.createDataFrame([(5, "department", "Service Desk")], "unit_id bigint, unit_type string, name string")
    got = sorted(rows(daily_backlog(tickets, units)), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    d = dt.date
    assert got == [
        (None, None, d(2024, 3, 4), 1, 1, 0, 0),
        (None, None, d(2024, 3, 5), 0, 0, 0, 0),
        (5, "Service Desk", d(2024, 3, 3), 2, 0, 0, 2),
        (5, "Service Desk", d(2024, 3, 4), 1, 0, 1, 2),
        (5, "Service Desk", d(2024, 3, 5), 0, 1, 0, 1),
    ]


def test_status_time_splits_at_midnight_and_crosses_buckets(spark):
    from deskflow.plans.availability import status_time_by_day
    changes = spark.createDataFrame([
        (1, 1, "Available", TS(2024, 3, 3, 23, 30)),
        (2, 1, "BUSY", TS(2024, 3, 4, 0, 30)),
        (3, 1, "busy", TS(2024, 3, 4, 0, 30)),
        (4, 1, " available ", TS(2024, 3, 4, 5, 0)),
        (5, 2, "On Phone", TS(2024, 3, 4, 9, 0)),
    ], "change_id bigint, login_id bigint, status string, changed_at timestamp_ntz")
    staff = spark.createDataFrame([(1, "ann")], "login_id bigint, username string")
    got = sorted(rows(status_time_by_day(changes, staff)))
    assert got == [
        (1, "ann", dt.date(2024, 3, 3), "available", 1800.0, 1),
        (1, "ann", dt.date(2024, 3, 4), "available", 1800.0, 0),
        (1, "ann", dt.date(2024, 3, 4), "busy", 16200.0, 2),
    ]


def test_sla_outcome_by_priority_counts_unreadable_flags_as_tickets(spark):
    log = spark.createDataFrame([("P1", True), ("P1", False), ("P1", None), ("POther", True)],
                                "priority string, miss_sla boolean")
    got = sorted(rows(R.sla_outcome_by_priority(log)))
    assert got == [("P1", 3, 1, 1, 1 / 3), ("POther", 1, 0, 1, 1.0)]
