"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os

from deskflow.__main__ import available_jobs, main


def test_list_and_run(spark, sf0001, scratch, capsys):
    assert "ticket_log_weekly" in available_jobs()
    assert main(["list"]) == 0
    assert "misses_by_client" in capsys.readouterr().out
    out = os.path.join(scratch, "misses")
    assert main(["misses_by_client", "--tables", sf0001, "--out", out, "--param", "team=apps"]) == 0
    assert spark.read.parquet(out).columns == ["client", "tickets", "total"]
