"""Feed runs to Bronze and Bronze files to Silver, against plain-Python versions."""

import json
import os

import pandas as pd
import pytest

from marquee import jobs
from tests import brute
from tests.test_bronze_brute import same


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def expected_snapshot(tables):
    pages = pd.read_parquet(os.path.join(tables, "feed_pages.parquet"))
    out = {}
    for run_id, run in pages.groupby("run_id"):
        if (run.status != 200).any():
            continue
        stamp = run.fetched_at.min()
        text = stamp.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        position = 0
        for row in run.sort_values("page").itertuples(index=False):
            try:
                body = json.loads(row.body)
            except ValueError:
                continue
            results = body.get("results") if isinstance(body, dict) else None
            for item in results if isinstance(results, list) else []:
                out[(run_id, position)] = brute.fields(item, brute.BRONZE_KINDS[:11]) + (
                    int(row.page), text, stamp.strftime("%Y"), stamp.strftime("%m"), stamp.strftime("%d"))
                position += 1
    return out


def test_bronze_snapshot(spark, tables):
    want = expected_snapshot(tables)
    got = {(r["run_id"], r["position"]): tuple(r)[2:] for r in jobs.bronze_snapshot(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(same(list(got[k]), list(want[k])) for k in want)
    stamps = {(r["run_id"], r["position"]): (r["id"], r["ingestion_timestamp"]) for r in jobs.stamp_ingestion(spark, tables).collect()}
    assert stamps == {k: (v[0], v[12]) for k, v in want.items()}


def test_feed_to_silver_keeps_one_row_per_run_and_movie(spark, tables):
    want = expected_snapshot(tables)
    passing = {(run, v[0]) for (run, _), v in want.items()
               if v[8] is not None and v[8] >= 100 and v[0] is not None and v[1] is not None}
    got = [(r["run_id"], r["id"]) for r in jobs.feed_to_silver(spark, tables).collect()]
    assert sorted(got) == sorted(passing)


def test_silver_from_files_keeps_first_passing_line(spark, tables):
    lines = pd.read_parquet(os.path.join(tables, "bronze_lines.parquet"))
    want = {}
    for path, group in lines.groupby("file_path"):
        if not (path.startswith("bronze/popular/") and path.endswith(".json")):
            continue
        parsed = [(int(no), brute.classify(line)) for no, line in zip(group.line_no, group.line)]
        if any(kind == "bad" for _, (kind, _) in parsed):
            continue
        for no, (kind, obj) in sorted(parsed):
            if kind != "record":
                continue
            f = dict(zip([n for n, _ in brute.BRONZE_KINDS], brute.fields(obj)))
            if f["vote_count"] is None or f["vote_count"] < 100 or f["id"] is None or f["title"] is None:
                continue
            want.setdefault((path, f["id"]), (f["title"], f["popularity"], f["overview"]))
    got = {(r["source_file"], r["id"]): (r["title"], r["popularity"], r["overview"]) for r in jobs.silver_from_files(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(same(list(got[k]), list(want[k])) for k in want)


JSON_TYPES = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}


def test_feed_schema_report_counts_every_key(spark, tables):
    pages = pd.read_parquet(os.path.join(tables, "feed_pages.parquet"))
    want = {}
    for row in pages[pages.status == 200].itertuples(index=False):
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        results = body.get("results") if isinstance(body, dict) else None
        for movie in results if isinstance(results, list) else []:
            if not isinstance(movie, dict):
                continue
            kinds = {name: "missing" for name, _ in brute.BRONZE_KINDS[:11]} | {k: JSON_TYPES[type(v)] for k, v in movie.items()}
            for key in kinds.items():
                n, first, last = want.get(key, (0, row.fetched_at, row.fetched_at))
                want[key] = (n + 1, min(first, row.fetched_at), max(last, row.fetched_at))
    report = jobs.feed_schema_report(spark, tables).collect()
    assert {(r["field"], r["json_type"]): (r["movies"], r["first_seen"], r["last_seen"]) for r in report} == want
    expected = {r["field"]: r["expected_type"] for r in report}
    assert (expected["id"], expected["genre_ids"], expected["adult"], expected["title"]) == ("number", "array", "boolean", "string")
    known = {name for name, _ in brute.BRONZE_KINDS[:11]}
    assert all((kind is None) == (name not in known) for name, kind in expected.items())
