"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["feed_pages", "bronze_lines", "bronze_arrivals", "bronze_movies", "silver_snapshots", "genre_names"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 3):.3f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return out


ROUNDED = " * 100) / 100"
# A mean on a half cent may round either way, as it depends on the order of the sum.
# The statement is also run with every value moved by 1e-9 before it is rounded.
NUDGES = ["", " + 1e-7", " - 1e-7"]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    answers = []
    for nudge in NUDGES if ROUNDED in sql else NUDGES[:1]:
        columns, expected = duck_rows(tables_dir, sql.replace(ROUNDED, f" * 100{nudge}) / 100"))
        assert spark_df.columns == columns, (spark_df.columns, columns)
        assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
        want = [tuple(_norm(v) for v in r) for r in expected]
        answers.append(want if ordered else sorted(want, key=_sort_key))
    if not ordered:
        got = sorted(got, key=_sort_key)
    bad = [(g, w) for g, *w in zip(got, *answers) if not all(any(map(_close, [v] * len(of), of)) for v, *of in zip(g, *w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
