"""Every job with a stated SQL result gives exactly that result.

Each ``*_SQL`` constant in ``deskflow.jobs`` states, for DuckDB over the same
Parquet tables, what the job of the same name returns. The comparison runs
on the sf0.01 tables and on the small table set with nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import deskflow.jobs
import sqlcheck
from table_folders import data_dir


def _cases():
    for info in pkgutil.iter_modules(deskflow.jobs.__path__):
        module = importlib.import_module(f"deskflow.jobs.{info.name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(module, name, attr, id=f"{info.name}.{name}")


def _table_sets():
    sets = ["sf0.01"]
    if os.path.isdir(os.path.join(data_dir(), "odd")):
        sets.append("odd")
    return sets


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(tables_dir):
        if tables_dir not in cons:
            cons[tables_dir] = sqlcheck.duck_connection(tables_dir)
        return cons[tables_dir]
    return get


@pytest.mark.parametrize("table_set", _table_sets())
@pytest.mark.parametrize("module,name,attr", list(_cases()))
def test_job_matches_sql(spark, duck, module, name, attr, table_set):
    tables_dir = os.path.join(data_dir(), table_set)
    job = getattr(module, name)
    problem = sqlcheck.diff(job(spark, tables_dir), duck(tables_dir), getattr(module, attr))
    assert problem is None, problem
