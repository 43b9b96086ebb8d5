"""Runnable jobs: each takes ``(spark, tables_dir, ...)``, reads the tables it
needs from ``tables_dir`` and returns the result ``DataFrame``.

Parameters default to a typical weekly run (team ``apps``, the week reported
on 2024-04-14); pass others for other teams and weeks. Where a job's result
can be stated in SQL, the module holds that statement beside the job as a
``*_SQL`` constant, written for DuckDB over the same tables registered as
views under their table names, and the test suite checks the job against it.
"""
