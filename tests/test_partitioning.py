"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from deskflow.plans import calls as K
from deskflow.plans import reports as R
from deskflow.plans import tickets as T
from deskflow.sources.exports import weekly_log
from deskflow.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioned_inputs_give_the_same_results(spark, sf001, parts):
    history = read_table(spark, sf001, "ticket_history")
    org_units = read_table(spark, sf001, "org_units")
    exports = read_table(spark, sf001, "ticket_exports")
    call_log = read_table(spark, sf001, "call_log")
    calls = read_table(spark, sf001, "call_sessions")
    engineers = K.department_engineers(read_table(spark, sf001, "staff"), org_units)
    cases = [
        (lambda h: T.initial_queue(h, org_units), history),
        (T.ticket_milestones, history),
        (lambda e: R.volume_by_client(weekly_log(e, "apps", "2024-04-14")), exports),
        (K.dispatch_summary, call_log),
        (lambda c: K.calls_before_call(c, engineers), calls),
    ]
    for build, source in cases:
        reshuffled = source.repartition(parts) if parts > 1 else source.coalesce(1)
        assert _rows(build(source)) == _rows(build(reshuffled))
