"""Bronze NDJSON: strict and tolerant reads, validation, key checks, round trip."""

import math
import uuid

from pyspark.sql import functions as F

from marquee.sources import bronze
from marquee.workspace import run_folder

GOOD = "bronze/popular/feed=f000/year=2026/month=05/day=01/data_1.json"
BAD = "bronze/popular/feed=f000/year=2026/month=05/day=01/data_2.json"


def lines(spark):
    # Made-up Bronze files; the second holds one malformed line.
    rows = [
        (GOOD, 1, '{"id": 1, "title": "a", "vote_count": 150.0, "poster_path": "/p.jpg"},'),
        (GOOD, 2, "   "),
        (GOOD, 3, '{"id": 2, "title": null, "vote_average": NaN, "zeta": 1, "alpha": 2}'),
        (GOOD, 4, '{"title": "c"}'),
        (BAD, 1, '{"id": 3, "title": "d"}'),
        (BAD, 2, "{bad"),
        (BAD, 3, '{"id": 4, "title": "e"},{"id": 5}'),
        ("bronze/tmp/x.json", 1, '{"id": 9, "title": "z"}'),
    ]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_strict_rejects_whole_file(spark):
    got = bronze.bronze_read(lines(spark)).collect()
    assert sorted((r["file_path"], r["line_no"]) for r in got if r["file_path"] != "bronze/tmp/x.json") == [
        (GOOD, 1), (GOOD, 3), (GOOD, 4)]
    first = {r["file_path"]: r["first_bad_line"] for r in bronze.rejected_files(lines(spark)).collect()}
    assert first == {BAD: 2}


def test_tolerant_keeps_good_lines(spark):
    got = {(r["file_path"], r["line_no"]): r for r in bronze.bronze_read_tolerant(lines(spark)).collect()}
    assert (BAD, 1) in got and (BAD, 2) not in got and (BAD, 3) not in got
    assert got[(GOOD, 1)]["vote_count"] == 150
    assert math.isnan(got[(GOOD, 3)]["vote_average"])
    bad = sorted(r["line_no"] for r in bronze.malformed_lines(lines(spark)).collect())
    assert bad == [2, 3]


def test_validation_report(spark):
    report = {r["file_path"]: r for r in bronze.validation_report(lines(spark)).collect()}
    good = report[GOOD]
    assert (good["lines"], good["blank_lines"], good["bad_lines"], good["records"]) == (4, 1, 0, 3)
    assert (good["missing_id"], good["missing_title"], good["accepted"]) == (1, 1, True)
    assert report[BAD]["bad_lines"] == 2 and report[BAD]["accepted"] is False


def test_known_and_dropped_keys(spark):
    got = {(r["file_path"], r["line_no"]): r for r in bronze.known_and_dropped(lines(spark)).collect()}
    assert got[(GOOD, 1)]["present"] == ["id", "title", "vote_count"]
    assert got[(GOOD, 1)]["dropped"] == ["poster_path"]
    assert got[(GOOD, 3)]["present"] == ["id", "title", "vote_average"]
    assert got[(GOOD, 3)]["dropped"] == ["alpha", "zeta"]


def test_arrivals_are_filtered_and_counted(spark):
    rows = [("e1", "2026-05-01 10:00:00", "b", "bronze/popular/a%3D1/f+1.json", 10, "2026-05-01 10:00:01"),
            ("e1", "2026-05-01 10:00:00", "b", "bronze/popular/a%3D1/f+1.json", 10, "2026-05-01 10:00:01"),
            ("e2", "2026-05-01 09:00:00", "b", "bronze/popular/a%3D1/f+1.json", 12, "2026-05-03 10:00:00"),
            ("e3", "2026-05-01 10:00:00", "b", "bronze/popular/a%3D1/f.json.tmp", 1, "2026-05-01 10:00:01"),
            ("e4", "2026-05-01 10:00:00", "b", "bronze/tmp/f.json", 1, "2026-05-01 10:00:01")]
    df = spark.createDataFrame(rows, "event_id string, event_time string, bucket string, object_key string, "
                                     "object_size bigint, received_at string").withColumn(
        "event_time", F.col("event_time").cast("timestamp_ntz"))
    got = bronze.arrived_files(df).collect()
    assert len(got) == 1
    assert got[0]["object_key"] == "bronze/popular/a=1/f 1.json"
    assert (got[0]["deliveries"], got[0]["object_size"], got[0]["first_event_time"].hour) == (3, 12, 9)


def test_ndjson_round_trip(spark):
    from tests.test_silver import bronze as bronze_rows
    df = bronze_rows(spark, [
        dict(position=0, title="Ünïcödé ☃ 映画", overview="line one\nline two", vote_average=float("nan"),
             genre_ids=[35, 12, 35]),
        dict(position=1, title=None, genre_ids=None, ingestion_timestamp="2026-05-01T23:30:00-06:00"),
        dict(position=2, ingestion_timestamp="not a stamp"),
    ])
    path = f"{run_folder(spark, 'test-bronze')}/{uuid.uuid4().hex}"
    rejected = bronze.write_bronze(df, path)
    assert [r["position"] for r in rejected.collect()] == [2]
    back = {r["position"]: r for r in bronze.read_bronze_json(spark, path).collect()}
    assert set(back) == {0, 1}
    assert back[0]["title"] == "Ünïcödé ☃ 映画" and back[0]["overview"] == "line one\nline two"
    assert math.isnan(back[0]["vote_average"]) and back[0]["genre_ids"] == [35, 12, 35]
    assert back[1]["title"] is None and (back[1]["month"], back[1]["day"]) == ("05", "02")
    text = spark.read.text(path).collect()
    assert any('"title":null' in r[0] for r in text)


def test_lines_read_from_storage_match_written_files(spark):
    from tests.test_silver import bronze as bronze_rows
    df = bronze_rows(spark, [dict(position=0, id=1), dict(position=1, id=2, title="a\nb")])
    root = f"{run_folder(spark, 'test-storage')}/lake"
    bronze.write_bronze(df, f"{root}/bronze/popular/feed=f000")
    read = bronze.lines_from_storage(spark, root)
    paths = {r["file_path"] for r in read.collect()}
    assert paths and all(p.startswith("bronze/popular/feed=f000/year=2026/month=05/day=01/") for p in paths)
    rows = bronze.bronze_read(read).collect()
    assert sorted(r["id"] for r in rows) == [1, 2] and {r["title"] for r in rows} == {"t", "a\nb"}


def test_line_numbers_survive_split_reads(spark):
    """A file read in many splits still numbers its lines 1..n in order."""
    root = f"{run_folder(spark, 'test-splits')}/lake"
    n = 30000
    # Made-up Bronze file: numbered records padded to force several splits.
    body = spark.range(1, n + 1).select(F.format_string('{"id": %d, "title": "%s"}', "id", F.lit("x" * 200)).alias("value"))
    body.coalesce(1).write.text(f"{root}/bronze/popular/big")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 * 1024))
    try:
        read = bronze.lines_from_storage(spark, root, suffix=".txt")
        rows = read.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == n
    import json as _json
    assert all(_json.loads(r["line"])["id"] == r["line_no"] for r in rows)
