"""Week bounds are wall-clock times, whatever zone the machine is in."""

from __future__ import annotations

import os
import subprocess
import sys

from deskflow.jobs import tickets

SCRIPT = """
import sys
from deskflow.jobs import tickets
from deskflow.session import build_session
spark = build_session("zone", master="local[1]", conf={"spark.sql.shuffle.partitions": "1"})
print("found", tickets.previous_week_tickets(spark, sys.argv[1]).count())
"""


def test_week_does_not_move_with_the_machine(spark, sf001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", SCRIPT, sf001], env=env, capture_output=True, text=True, timeout=120)
    assert f"found {tickets.previous_week_tickets(spark, sf001).count()}" in run.stdout, run.stderr[-2000:]
