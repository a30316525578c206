"""Streaming jobs on hand-built notifications: exactly once across retries,
repeat deliveries and restarts; idempotent upserts."""

import datetime as dt
from marquee.streaming import catalog, daily
from marquee.workspace import run_folder

F1 = "bronze/popular/feed=f000/year=2026/month=05/day=01/data (1).json"
F2 = "bronze/popular/feed=f000/year=2026/month=05/day=02/data_2.json"
F3 = "bronze/popular/feed=f000/year=2026/month=05/day=03/data_3.json"
STAMP = "2026-05-01T12:00:00.000000+00:00"


def record(i, votes=500):
    return ('{"id": %d, "title": "M%d", "genre_ids": [28], "popularity": 1.0, "vote_average": 7.0, '
            '"vote_count": %d, "source_page": 1, "ingestion_timestamp": "%s"}' % (i, i, votes, STAMP))


def lines(spark):
    # Made-up Bronze files: F2 holds a malformed line, F3 only low-vote rows.
    rows = [(F1, 1, record(1)), (F1, 2, record(2)), (F1, 3, record(1)),
            (F2, 1, record(3)), (F2, 2, "{bad"),
            (F3, 1, record(4, votes=5))]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def arrival(event_id, key, received):
    encoded = key.replace("=", "%3D").replace(" ", "+").replace("(", "%28").replace(")", "%29")
    t = dt.datetime(2026, 5, 1, received)
    return (event_id, t, "ObjectCreated:Put", "lake", encoded, 100, t)


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(i, f"M{i}", g, p, 7.0, v, t) for i, g, p, v, t in rows],
        "id bigint, title string, genres string, popularity double, vote_average double, vote_count bigint, "
        "ingestion_timestamp timestamp_ntz")


def test_catalog_keeps_newest(spark):
    path = f"{run_folder(spark, 'test-catalog')}/catalog"
    new, old = dt.datetime(2026, 5, 2), dt.datetime(2026, 5, 1)
    batch = snapshots(spark, [(1, "Action", 2.0, 500, new), (2, "Drama", 1.0, 500, old), (3, "Drama", 1.0, 500, None)])
    catalog.merge_into_catalog(batch, path, buckets=4)
    catalog.merge_into_catalog(batch, path, buckets=4)  # replay
    catalog.merge_into_catalog(snapshots(spark, [(1, "Comedy", 9.0, 500, old), (2, "War", 3.0, 500, new)]), path, buckets=8)
    # A catalog keeps the buckets it was created with.
    got = {r["id"]: (r["genres"], r["popularity"]) for r in catalog.read_catalog(spark, path).collect()}
    assert got == {1: ("Action", 2.0), 2: ("War", 3.0)}


def test_genre_day_means_update_with_late_rows(spark):
    folder = run_folder(spark, "test-daily")
    landing, table, checkpoint = f"{folder}/landing", f"{folder}/means", f"{folder}/checkpoint"
    day1, day2 = dt.datetime(2026, 5, 1, 10), dt.datetime(2026, 5, 2, 10)
    first = snapshots(spark, [(1, "Action, Drama", 10.0, 500, day1), (2, "Action", 20.0, 500, day2),
                              (3, "Action", 99.0, 5, day2)])
    first.write.mode("append").parquet(landing)
    schema = first.schema
    daily.start_genre_day_means(spark.readStream.schema(schema).parquet(landing), table, checkpoint).awaitTermination()
    snapshots(spark, [(4, "Action", 30.0, 500, day1)]).write.mode("append").parquet(landing)   # late row for day 1
    daily.start_genre_day_means(spark.readStream.schema(schema).parquet(landing), table, checkpoint).awaitTermination()
    got = {(r["genre"], r["day"].day): (r["snapshots"], r["avg_popularity"]) for r in daily.read_genre_day_means(spark, table).collect()}
    assert got == {("Action", 1): (2, 20.0), ("Drama", 1): (1, 10.0), ("Action", 2): (1, 20.0)}
