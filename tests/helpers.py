"""Helpers that several tests share."""

from __future__ import annotations

import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return normalise(value.tolist())
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ")
    return value


def rows_of(records, columns) -> list[tuple]:
    """Rows as sorted tuples of normalised values, for order-insensitive comparison."""
    out = [tuple(normalise(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
