"""Helpers shared by the tests: DuckDB views, row normalisation, plan text."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import glob
import io
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def normalised_rows(rows) -> list:
    """Rows as sorted tuples of comparable values (timestamps in UTC, numbers rounded)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """``df`` has the SQL result's columns, in order, and the same multiset of rows."""
    result = duck(data_dir).execute(sql)
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    expected = normalised_rows(result.fetchall())
    got = normalised_rows(df.collect())
    assert len(got) == len(expected)
    assert got == expected


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
