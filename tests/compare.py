"""Compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "event_log event_messages check_messages count_snapshots incident_store incident_messages "
    "resolutions lineage_nodes lineage_edges model_replies"
).split()


def duck(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], key: list[str], columns: list[str]):
    def k(r):
        return tuple(str(_norm(r[c])) for c in key)

    a = {k(r): r for r in actual}
    e = {k(r): r for r in expected}
    assert len(a) == len(actual), "duplicate keys in result"
    missing = sorted(set(e) - set(a))[:5]
    extra = sorted(set(a) - set(e))[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = []
    for kk, er in e.items():
        ar = a[kk]
        for c in columns:
            x, y = _norm(ar[c]), _norm(er[c])
            if not _same(x, y):
                bad.append((kk, c, x, y))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
