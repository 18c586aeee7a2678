"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table in the folder."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    """Plain Python values: NaN as a marker, arrays as tuples."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row: tuple) -> tuple:
    """Sort key: exact values first, doubles last, so near-equal doubles still pair up."""
    exact = tuple(repr(v) for v in row if not isinstance(v, (float, tuple)))
    approx = tuple((0, v, "") if isinstance(v, float) else (1, 0.0, repr(v))
                   for v in row if isinstance(v, (float, tuple)))
    return exact, approx


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """The job and the SQL give the same multiset of rows; doubles agree within the tolerances."""
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w))]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; first differences {bad[:5]}")
