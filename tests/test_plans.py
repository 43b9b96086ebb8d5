"""Physical plans have the shape that keeps the jobs scalable."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import deskflow.jobs
from deskflow.jobs import calls, tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Plan as on large data: no side is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_lookback_joins_are_equi_joins(spark, sf001, no_broadcast):
    for job in (calls.call_status_changes, calls.calls_before_call):
        plan = _plan(job(spark, sf001))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "SortMergeJoin" in plan


def test_weekly_log_reads_the_history_once(spark, sf001, no_broadcast):
    plan = _plan(tickets.ticket_log_weekly(spark, sf001))
    assert plan.count("ticket_history.parquet") == 1
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_backlog_reads_tickets_in_full_once(spark, sf001, no_broadcast):
    plan = _plan(tickets.ticket_backlog_daily(spark, sf001))
    scans = [line for line in plan.splitlines() if "tickets.parquet" in line]
    # One scan feeds the day events; a narrow one gives the one-row last day.
    assert len(scans) == 2
    assert sum("department_id" in line for line in scans) == 1


def test_status_time_orders_rows_within_login_hours(spark, sf001, no_broadcast):
    plan = _plan(calls.engineer_status_time(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    row_window = [w for w in windows if "lead(start_at" in w]
    assert row_window and all("windowspecdefinition(login_id#" in w and "__bucket#" in w for w in row_window)
    assert plan.count("availability_history.parquet") == 2


def test_dispatch_summary_limits_before_the_shuffle(spark, sf001):
    plan = _plan(calls.dispatch_summary(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _table_jobs():
    for info in pkgutil.iter_modules(deskflow.jobs.__path__):
        module = importlib.import_module(f"deskflow.jobs.{info.name}")
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    yield pytest.param(fn, id=f"{info.name}.{name}")


@pytest.mark.parametrize("job", list(_table_jobs()))
def test_jobs_stay_on_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
