"""The live feed: scheduled runs are fetched once each, whatever stops and restarts.

File and data URLs made up here stand in for the feed's endpoint.
"""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from marquee.sources import live
from marquee.streaming.feed_log import log_pages, scheduled_pages

MOVIE = {"id": 1, "title": "A", "genre_ids": [18], "popularity": 5.0, "vote_average": 7.0, "vote_count": 200}


def reader(first="2026-01-01T00:00:00", interval=60, **more):
    return live.DueRunsReader({"url": "file:///p{page}", "first_run": first, "interval": str(interval), "pages": "2", **more})


def runs(found):
    return sorted({p.run_id for p in found})


def test_due_runs_follow_the_schedule():
    r = reader()
    start = r.initialOffset()["next"]
    assert start == int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    assert r.partitions({"next": start}, {"next": start}) == []
    found = r.partitions({"next": start}, {"next": start + 180})
    assert runs(found) == [start, start + 60, start + 120] and len(found) == 6
    latest, now = r.latestOffset()["next"], time.time()
    assert now - 5 < latest <= now + 61 and (latest - start) % 60 == 0


def test_a_changed_interval_repeats_and_skips_nothing():
    start = reader().first
    assert runs(reader(interval=45).partitions({"next": start + 120}, {"next": start + 225})) == [start + 135, start + 180]


def test_nothing_is_due_before_the_first_run():
    r = reader(first="2999-01-01T00:00:00+00:00")
    assert r.latestOffset() == r.initialOffset()
    with pytest.raises(ValueError):
        reader(interval=0)


@pytest.fixture
def endpoint(tmp_path):
    for page in (1, 2):
        (tmp_path / f"page-{page}.json").write_text(json.dumps({"results": [{**MOVIE, "id": page}]}))
    return f"file://{tmp_path}/page-{{page}}.json"


def test_restarts_take_every_due_run_once(spark, endpoint, tmp_path):
    first = dt.datetime.now(dt.timezone.utc).replace(microsecond=0) - dt.timedelta(seconds=4)
    pages = scheduled_pages(spark, endpoint, first.isoformat(), interval=2, pages=2)
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")

    def fail(batch, epoch):
        raise RuntimeError("made up: the first batch fails")

    failing = pages.writeStream.foreachBatch(fail).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    with pytest.raises(Exception, match="made up"):
        failing.awaitTermination()
    seen = []
    for _ in range(3):
        log_pages(pages, log, checkpoint).awaitTermination()
        seen.append(spark.read.parquet(log).count())
        time.sleep(2.1)
    assert seen[0] < seen[1] < seen[2]
    fetched = spark.read.parquet(log).groupBy("run_id").agg(F.sort_array(F.collect_list("page")).alias("pages"), F.min("status").alias("status")).orderBy("run_id").collect()
    start = int(first.timestamp())
    assert [r.run_id for r in fetched] == list(range(start, start + 2 * len(fetched), 2))
    assert all(r.pages == [1, 2] and r.status == 200 for r in fetched)


def test_requested_pages_are_asked_for_once_and_landed(spark, tmp_path):
    page = lambda *ids: "data:application/json," + json.dumps({"results": [{**MOVIE, "id": i} for i in ids]}).replace(" ", "")
    rows = [(1, 1, page(1, 2)), (1, 2, page(3)), (2, 1, page(4)), (2, 2, f"file://{tmp_path}/none"), (3, 1, None), (4, 1, "no address"), (5, 1, "data:,%FF")]
    requests = spark.createDataFrame(rows, "run_id long, page int, url string")
    answers = live.fetch_pages(requests)
    assert {(r.run_id, r.page): r.status for r in answers.collect()} == {
        (1, 1): 200, (1, 2): 200, (2, 1): 200, (2, 2): 0, (3, 1): 0, (4, 1): 0, (5, 1): 0}
    assert answers.select("fetched_at").collect() == answers.select("fetched_at").collect()
    landed = live.land_runs(requests, str(tmp_path / "bronze"))
    assert sorted((r.run_id, r.position, r.id, r.source_page) for r in landed.collect()) == [(1, 0, 1, 1), (1, 1, 2, 1), (1, 2, 3, 2)]
    assert live.fetch_pages(requests.limit(0)).count() == 0
