"""Feed pages: run checks, flattening, projection and run reports."""

import datetime as dt
import json

from marquee.sources import feed, live


# Pages of uneven length; a movie may lack keys or hold nulls.
BODIES = [
    {"results": [{"id": 31, "title": "Low Tide", "vote_count": 12.0, "video": False}]},
    {"results": []},
    {"results": [{"id": 32}, {"title": None, "id": None}, {"id": 33, "genre_ids": "18,35", "overview": "a\nb"}]},
    {"total_pages": 4},
]
SCHEMA = "fetch_id bigint, run_id bigint, page int, fetched_at timestamp_ntz, status int, body string"


def pages(spark, runs):
    """One row per page; ``runs`` maps a run to its pages' statuses."""
    rows = []
    for run_id, statuses in runs.items():
        for i, status in enumerate(statuses):
            body = json.dumps(BODIES[i]) if status == 200 else "<html>busy</html>"
            rows.append((10 * run_id + i, run_id, i + 1, dt.datetime(2026, 2, 3, 4, 50 - i), status, body))
    return spark.createDataFrame(rows, SCHEMA)


def test_rows_follow_pages_and_lists(spark):
    rows = feed.bronze_snapshot(pages(spark, {4: [200] * 4})).orderBy("position").collect()
    assert [(r["position"], r["source_page"], r["id"]) for r in rows] == [(0, 1, 31), (1, 3, 32), (2, 3, None), (3, 3, 33)]
    assert {r["ingestion_timestamp"] for r in rows} == {"2026-02-03T04:47:00.000000+00:00"}
    assert (rows[0]["vote_count"], rows[0]["overview"], rows[3]["genre_ids"], rows[3]["overview"]) == (12, None, None, "a\nb")
    assert "video" not in rows[0].asDict()


def test_one_failed_page_voids_its_run_alone(spark):
    df = pages(spark, {4: [200] * 4, 5: [200, 200, 0, 200], 6: [503]})
    assert {r["run_id"] for r in feed.paged_source(df).collect()} == {4}
    assert {r["run_id"] for r in feed.bronze_snapshot(df).collect()} == {4}
    assert {r["run_id"]: r["error_pages"] for r in feed.failed_runs(df).collect()} == {5: 1, 6: 1}
    report = {r["run_id"]: (r["pages"], r["error_pages"], r["records"], r["status"]) for r in feed.ingest_run_report(df).collect()}
    assert report == {4: (4, 0, 4, "ok"), 5: (4, 1, 1, "failed"), 6: (1, 1, 0, "failed")}


def test_pages_without_movies_give_no_rows(spark):
    flat = feed.flatten_pages(pages(spark, {4: [200] * 4})).collect()
    assert sorted((r["source_page"], r["position"]) for r in flat) == [(1, 0), (3, 0), (3, 1), (3, 2)]


def test_an_unreachable_page_is_a_failed_page(spark, tmp_path):
    (tmp_path / "page-1.json").write_text(json.dumps(BODIES[0]))
    live.register(spark)
    url = f"file://{tmp_path}/page-{{page}}.json"
    fetched = {r["page"]: r["status"] for r in spark.read.format("catalog_pages").option("url", url).option("pages", 2).load().collect()}
    assert fetched == {1: 200, 2: live.UNREACHABLE}
