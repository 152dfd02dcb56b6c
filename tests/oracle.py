"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["sumstats", "variant_index", "gene_index", "hm3_panel", "study_manifest",
          "study_files", "export_files", "study_requests", "study_redeliveries", "slim_export_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", 0.0 if v == 0 else v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", float(v))
    if hasattr(v, "isoformat"):
        return ("ts", pd.Timestamp(v).tz_localize(None).isoformat()
                if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat())
    return ("val", v)


def bag(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, row)) for row in res.fetchall()], cols


def assert_same(df, con, sql, columns=None):
    rows_d, cols_d = duck_rows(con, sql)
    columns = columns or df.columns
    assert list(df.columns[:len(columns)]) == list(columns) or set(columns) <= set(df.columns)
    got, want = bag(spark_rows(df), columns), bag(rows_d, columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"extra {extra}; missing {missing}"
        )
