"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets (order-insensitive) after turning every value
into a canonical text form: timestamps and dates as ISO text, floats rounded
to 9 significant digits, arrays as tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime | np.datetime64):
        if pd.isna(v):
            return None
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def canonical_rows(pdf: pd.DataFrame) -> Counter:
    rows = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        rows[tuple(_canon(v) for v in rec)] += 1
    return rows


def spark_rows(df) -> tuple[list[str], Counter]:
    data = [tuple(r) for r in df.collect()]
    pdf = pd.DataFrame.from_records(data, columns=df.columns) if data else pd.DataFrame(columns=df.columns)
    return list(df.columns), canonical_rows(pdf)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    data = rel.fetchall()
    pdf = pd.DataFrame.from_records(data, columns=cols) if data else pd.DataFrame(columns=cols)
    return cols, canonical_rows(pdf)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:limit]
    only_d = list((d_rows - s_rows).elements())[:limit]
    return (f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}; "
            f"only in spark {only_s}; only in sql {only_d}")
