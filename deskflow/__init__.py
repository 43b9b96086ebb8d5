"""deskflow: service-desk operations analytics on Spark.

The library turns ticket-system tables, telephony tables and weekly sheet
exports into the service desk's operational reports: the weekly ticket log,
slow-call investigations, export clean-up, and the weekly volume, SLA,
automation, workload, scorecard and attendance reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the shuffles.

Layout:

- ``sources``: typed table loading, export parsing, folders of sheets, CSV/JDBC/Parquet.
- ``functions``: ``Column`` expressions (names, labels, flags, time formats).
- ``operators``: filters, joins, aggregates, set operations, orderings.
- ``plans``: multi-step pipelines (ticket log, call analysis, reports).
- ``streaming``: continuously maintained ticket milestones.
- ``jobs``: runnable entry points ``job(spark, tables_dir, ...)``.
"""

__version__ = "0.1.0"
