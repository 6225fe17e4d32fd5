"""Comparison of a Spark result with a reference SQL result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("frame_lines", "shape_library", "signal_samples", "topic_records", "observation_docs")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, places: int = 6, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    cols = spark_df.columns
    s_rows = sorted((tuple(_norm(r[c], places) for c in cols) for r in spark_df.collect()), key=repr)
    d_cols, d_raw = duck_rows(folder, sql)
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} sql {d_cols}"]
    d_rows = sorted((tuple(_norm(v, places) for v in r) for r in d_raw), key=repr)
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} sql {len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not _close(a, b, rel):
            problems.append(f"spark {a!r:.300}\n  sql {b!r:.300}")
            if len(problems) > 5:
                break
    return problems
