"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows: list[dict], columns: list[str], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches(df, tables_dir: str, sql: str, columns: list[str] | None = None,
                   digits: int = 6) -> None:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    got = [r.asDict(recursive=True) for r in df.collect()]
    want = duck(tables_dir, sql)
    if columns is None:
        columns = list(df.columns)
        if want:
            missing = [c for c in columns if c not in want[0]]
            assert not missing, f"SQL lacks columns {missing}"
    a = normalise(got, columns, digits)
    b = normalise(want, columns, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, digits)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x: tuple, y: tuple, digits: int) -> bool:
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if abs(p - q) > 10 ** (-digits + 1):
                return False
        elif p != q:
            return False
    return True
