"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from spokewise.sources.tables import TABLES, table_path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        return None if pd.isna(value) else value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same_kind(u, v):
    """A DATE read back through pandas may arrive as a midnight datetime."""
    if isinstance(u, datetime.datetime) != isinstance(v, datetime.datetime):
        if isinstance(u, datetime.datetime):
            u = u.date()
        if isinstance(v, datetime.datetime):
            v = v.date()
    return u, v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
                     ordered: bool = False) -> None:
    """Same multiset of rows (or same sequence when ``ordered``), floats within tolerance."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != expected {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for col, u, v in zip(columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None or u is v, (i, col, x, y)
                if u is not None:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (i, col, x, y)
            else:
                if hasattr(u, "item"):
                    u = u.item()
                if hasattr(v, "item"):
                    v = v.item()
                u, v = _same_kind(u, v)
                assert u == v, (i, col, x, y)
