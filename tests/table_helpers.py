"""Comparing job results with DuckDB over the same tables."""

import os

import duckdb
import pytest


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("appearances", "appearance_lines", "tournaments"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Comparable form of a cell: lists as sorted tuples, floats rounded."""
    if isinstance(value, (list, tuple)):
        return tuple(sorted((normalize(v) for v in value), key=repr))
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def scale_dir(data_root: str, scale: str) -> str:
    """The table folder of one scale, skipping the test when it is absent."""
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{scale} tables are not present")
    return path
