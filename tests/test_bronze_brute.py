"""Bronze line reading and feed flattening against plain-Python statements of
the same rules, on the whole tables."""

import json
import math
import os

import pandas as pd
import pytest

from marquee import jobs
from tests import brute


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def expected_lines(tables):
    lines = pd.read_parquet(os.path.join(tables, "bronze_lines.parquet"))
    out = {}
    for path, no, line in lines.itertuples(index=False):
        out[(path, int(no))] = brute.classify(line)
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_tolerant_read(spark, tables):
    want = {k: brute.fields(obj) for k, (kind, obj) in expected_lines(tables).items() if kind == "record"}
    got = {(r["file_path"], r["line_no"]): tuple(r)[2:] for r in jobs.bronze_read_tolerant(spark, tables).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if not same(list(got[k]), list(want[k]))]
    assert not bad, (bad[:3], got[bad[0]], want[bad[0]])


def test_strict_read_and_report(spark, tables):
    classified = expected_lines(tables)
    rejected = {p for (p, _), (kind, _) in classified.items() if kind == "bad"}
    got = {(r["file_path"], r["line_no"]) for r in jobs.bronze_read(spark, tables).collect()}
    assert got == {k for k, (kind, _) in classified.items() if kind == "record" and k[0] not in rejected}
    report = {r["file_path"]: r for r in jobs.bronze_validation_report(spark, tables).collect()}
    for path in {p for p, _ in classified}:
        mine = [v for (p, _), v in classified.items() if p == path]
        records = [obj for kind, obj in mine if kind == "record"]
        row = report[path]
        assert row["lines"] == len(mine)
        assert row["blank_lines"] == sum(k == "blank" for k, _ in mine)
        assert row["bad_lines"] == sum(k == "bad" for k, _ in mine)
        assert row["records"] == len(records)
        assert row["missing_id"] == sum(brute.typed(o.get("id"), "bigint") is None for o in records)
        assert row["missing_title"] == sum(o.get("title") is None for o in records)
        assert row["accepted"] == (path not in rejected)


def test_known_and_dropped_keys(spark, tables):
    known = [n for n, _ in brute.BRONZE_KINDS]
    want = {k: ([n for n in known if n in obj], sorted(set(obj) - set(known)))
            for k, (kind, obj) in expected_lines(tables).items() if kind == "record"}
    got = {(r["file_path"], r["line_no"]): (r["present"], r["dropped"]) for r in jobs.keep_known_columns(spark, tables).collect()}
    assert got == want


def test_feed_projection(spark, tables):
    pages = pd.read_parquet(os.path.join(tables, "feed_pages.parquet"))
    kinds = brute.BRONZE_KINDS[:11]
    want = {}
    for row in pages.itertuples(index=False):
        if row.status != 200:
            continue
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        results = body.get("results") if isinstance(body, dict) else None
        if isinstance(results, list):
            for i, item in enumerate(results):
                want[(row.fetch_id, i)] = brute.fields(item, kinds)
    got = {(r["fetch_id"], r["position"]): tuple(r)[2:] for r in jobs.project_source_fields(spark, tables).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if not same(list(got[k]), list(want[k]))]
    assert not bad, (bad[:3], got[bad[0]], want[bad[0]])
