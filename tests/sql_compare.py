"""Row-multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["spend_panel", "risk_patients", "survey_waves", "loss_trace", "row_vectors",
          "codebook", "risk_scores"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    return v


def _close(a, b, rel=1e-6, abs_=1e-8) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(float(v), 5))
                 if isinstance(v, (int, float)) and not isinstance(v, bool) else (2, str(v))
                 for v in row)


def assert_matches_sql(df, sql: str, tables_dir: str) -> int:
    rel = duck(tables_dir).execute(sql)
    cols = [d[0] for d in rel.description]
    assert list(df.columns) == cols
    got = sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()], key=_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(got)
