"""Comparing Spark results with DuckDB results or plain Python expectations."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["link_lines", "title_lines", "page_crawls", "volume_files", "volume_updates"]


def duck(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def _close(a, b, rel=1e-9, abs_=1e-15) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows: list[dict], expected: list[dict], key: list[str], rel: float = 1e-9):
    expected = [{k: _norm(v) for k, v in r.items()} for r in expected]
    got = {tuple(r[k] for k in key): r for r in spark_rows}
    want = {tuple(r[k] for k in key): r for r in expected}
    assert len(got) == len(spark_rows), "duplicate keys in result"
    missing = sorted(set(want) - set(got), key=repr)[:5]
    extra = sorted(set(got) - set(want), key=repr)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = []
    for k, w in want.items():
        g = got[k]
        for col, wv in w.items():
            if not _close(g[col], wv, rel):
                bad.append((k, col, g[col], wv))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:3]}"
