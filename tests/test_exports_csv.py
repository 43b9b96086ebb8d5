"""The weekly log CSV export round-trips exactly in export spelling."""

from __future__ import annotations

import os

from deskflow.jobs import tickets
from deskflow.plans.tickets import LOG_COLUMNS, log_for_export


def test_csv_export_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "log_csv")
    back = tickets.export_ticket_log_csv(spark, sf001, out_dir=out)
    assert back.columns == list(LOG_COLUMNS)
    expected = log_for_export(tickets.ticket_log_weekly(spark, sf001))
    as_text = expected.select(*[expected[c].cast("string").alias(c) for c in LOG_COLUMNS])
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in as_text.collect())
    assert got == want
    flags = {r.miss_sla for r in back.select("miss_sla").collect()}
    assert flags <= {"Yes", "No"}
    assert "Null" in {r.respond_min for r in back.select("respond_min").collect()} or back.count() == 0
