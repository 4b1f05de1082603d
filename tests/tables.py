"""Where the test tables lie, the same tables in DuckDB, and comparison of rows."""

from __future__ import annotations

import os

import duckdb

ROLES = ["agency", "feed_info", "stops", "routes", "trips", "stop_times", "calendar",
         "calendar_dates", "shapes", "frequencies", "transfers"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed's Parquet tables as views under their role names."""
    con = duckdb.connect()
    for role in ROLES:
        path = os.path.join(feed_dir, f"{role}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {role} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_cell(x) for x in r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets of rows."""
    return sorted(a, key=_order) == sorted(b, key=_order)


def _order(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)
