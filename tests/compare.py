"""Comparing a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("follow_edges", "edge_lines", "label_lines", "claimed_labels", "job_requests", "lineitem", "customer", "part")

LIBRARY_SQL = Path(__file__).resolve().parent.parent / "graphsets" / "plans" / "sql"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalized(rows, cols=None, order=None) -> Counter:
    out = Counter()
    for r in rows:
        values = r if order is None else [r[order.index(c)] for c in cols]
        out[tuple(_norm(x) for x in values)] += 1
    return out


def assert_same(df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> None:
    """The DataFrame and the SQL return the same rows (as multisets), same column names."""
    cols, expected = duckdb_rows(sql, folder)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    keep = [c for c in cols if c not in ignore]
    got = normalized([[r[c] for c in keep] for r in df.collect()])
    want = normalized([[row[cols.index(c)] for c in keep] for row in expected])
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
