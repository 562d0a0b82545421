"""Helpers that run a statement in DuckDB over the Parquet tables and compare it with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("fin_statements", "bureau_reports", "bank_months", "underwriting", "ledger_txns", "invoices",
          "property_loans", "facility_book", "default_flags", "industry_scores", "downturn_overlays",
          "property_markets", "saved_scores")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
            a = a.date() if isinstance(a, datetime.datetime) else a
            b = b.date() if isinstance(b, datetime.datetime) else b
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    return a == b


def compare(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if keys:
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        expected = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            assert _close(a, b, rel), f"column {c} row {i}: spark={a!r} sql={b!r}"
