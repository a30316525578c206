"""Silver and Gold tables: registration, replay repair and whole replacement."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import marts
from marquee.schemas import SILVER_SCHEMA
from marquee.sources import tables
from marquee.workspace import run_folder


def silver_rows(spark, rows):
    base = dict(id=1, title="t", original_title="t", release_date=None, original_language="en", popularity=10.0,
                vote_average=7.0, vote_count=500, adult=False, overview="o", source_page=1,
                ingestion_timestamp=dt.datetime(2026, 5, 1, 12), genres="Action", ingestion_date=dt.date(2026, 5, 1),
                audience_score=70, year="2026", month="05", day="01")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in SILVER_SCHEMA.fields) for r in rows], SILVER_SCHEMA)


def test_register_keeps_zero_padded_partitions(spark):
    path = run_folder(spark, "test-register")
    tables.append_silver(silver_rows(spark, [dict(id=1), dict(id=2, day="02"), dict(id=3, day="02")]), path)
    spark.sql("DROP TABLE IF EXISTS test_silver")
    table = tables.register_silver(spark, "test_silver", path)
    counts = {(r["year"], r["month"], r["day"]): r["row_count"] for r in tables.partition_row_counts(table).collect()}
    assert counts == {("2026", "05", "01"): 1, ("2026", "05", "02"): 2}
    tables.append_silver(silver_rows(spark, [dict(id=4, day="09")]), path)
    spark.catalog.recoverPartitions("test_silver")
    assert spark.table("test_silver").where("day = '09'").count() == 1
    described = [tuple(r) for r in tables.describe_columns(spark, "test_silver").collect()]
    assert described[3] == (4, "release_date", "timestamp_ntz") and described[-1] == (18, "day", "string")


def test_replays_removed_from_changed_partitions_only(spark):
    path = run_folder(spark, "test-replays")
    nan = float("nan")
    rows = [dict(id=1, popularity=nan), dict(id=1, popularity=nan, day="09"),   # replay, NaN equal to NaN
            dict(id=2), dict(id=2, day="09"), dict(id=2, day="09"),             # written twice, then replayed
            dict(id=3, day="05"), dict(id=3, vote_count=501, day="09")]          # differs: both kept
    tables.append_silver(silver_rows(spark, rows), path)
    spark.sql("DROP TABLE IF EXISTS test_repair")
    tables.register_silver(spark, "test_repair", path)
    changed = {(r["day"], r["rows_after"]) for r in tables.repair_replays(spark, "test_repair").collect()}
    assert changed == {("09", 1)}
    left = sorted((r["id"], r["day"]) for r in spark.table("test_repair").collect())
    assert left == [(1, "01"), (2, "01"), (3, "05"), (3, "09")]


def test_publish_leaves_no_stale_rows(spark):
    history = silver_rows(spark, [
        dict(id=1, ingestion_timestamp=dt.datetime(2026, 3, 1)),
        dict(id=2, ingestion_timestamp=dt.datetime(2026, 5, 1)),
    ])
    path = f"{run_folder(spark, 'test-publish')}/movie_ranking"
    tables.publish_table(marts.movie_ranking(history, dt.datetime(2026, 3, 2)), "test_ranking", path)
    in_use = spark.table("test_ranking")
    assert sorted(r["id"] for r in in_use.collect()) == [1, 2]  # no upper bound
    tables.publish_table(marts.movie_ranking(history, dt.datetime(2026, 5, 2)), "test_ranking", path)
    assert [r["id"] for r in spark.table("test_ranking").collect()] == [2]
    assert sorted(r["id"] for r in in_use.collect()) == [1, 2]  # what is being read stays for one more publish
    for _ in range(2):
        tables.publish_table(marts.movie_ranking(history, dt.datetime(2026, 5, 2)), "test_ranking", path)
        assert [r["id"] for r in spark.table("test_ranking").collect()] == [2]
    versions = [f"{path.removeprefix('file:')}/{v}" for v in os.listdir(path.removeprefix("file:"))]
    assert len(versions) == 2 and all(spark.read.parquet(v).count() == 1 for v in versions)  # no file of the first publish is left


def test_published_table_can_change_its_columns(spark):
    path = run_folder(spark, "test-columns")
    tables.publish_table(spark.range(3), "test_columns", path)
    assert tables.publish_table(spark.range(2).withColumn("more", F.lit("x")), "test_columns", path).columns == ["id", "more"]
    assert spark.table("test_columns").count() == 2


def test_append_registers_only_what_is_new(spark, monkeypatch):
    path = run_folder(spark, "test-append")
    tables.append_silver(silver_rows(spark, [dict(id=1)]), path)
    tables.register_silver(spark, "test_append", path)
    monkeypatch.setattr(tables, "_columns_on_disk", None)  # the files before are not read again
    more = silver_rows(spark, [dict(id=2, day="07"), dict(id=3), dict(id=4, year=None, month=None, day=None)]).withColumn("runtime", F.lit(95))
    assert tables.append_silver(more, path, "test_append") == 3
    assert {r["id"]: (r["day"], r["runtime"]) for r in spark.table("test_append").collect()} == {1: ("01", None), 2: ("07", 95), 3: ("01", 95), 4: (None, 95)}


def test_failed_publish_leaves_the_old_table(spark):
    path = run_folder(spark, "test-failed-publish")
    tables.publish_table(spark.range(3), "test_kept", path)
    with pytest.raises(Exception, match="on purpose"):
        tables.publish_table(spark.range(3).select(F.raise_error(F.lit("on purpose")).alias("id")), "test_kept", path)
    assert spark.table("test_kept").count() == 3


def test_register_merges_columns_of_all_files(spark):
    path = run_folder(spark, "test-merge")
    rows = silver_rows(spark, [dict(id=1), dict(id=2, day="02")])
    tables.append_silver(rows.where("id = 1"), path)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True)}
    tables.register_silver(spark, "test_merged", path)
    rows.where("id = 2").withColumn("runtime", F.lit(95)).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    table = tables.register_silver(spark, "test_merged", path)
    assert {r["id"]: r["runtime"] for r in table.collect()} == {1: None, 2: 95}
    assert "runtime" in {r["column_name"] for r in tables.describe_columns(spark, "test_merged").collect()}
    assert all(os.path.getmtime(f) == t for f, t in before.items())


def test_replays_without_a_date_are_repaired(spark):
    path = run_folder(spark, "test-undated")
    undated = dict(year=None, month=None, day=None)
    tables.append_silver(silver_rows(spark, [dict(id=1, **undated), dict(id=1, **undated), dict(id=2)]), path)
    tables.register_silver(spark, "test_undated", path)
    tables.repair_replays(spark, "test_undated")
    assert sorted((r["id"], r["day"]) for r in spark.table("test_undated").collect()) == [(1, None), (2, "01")]
    assert "year=None" not in os.listdir(path.removeprefix("file:"))


def test_preview_shows_a_few_whole_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    shown = jobs.preview_rows(spark, folder)
    assert 0 < shown.count() <= 10


def test_rebuilt_days_replace_late_rows_and_leave_other_files(spark):
    path = run_folder(spark, "test-days")
    first, second = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    rows = [dict(id=1, ingestion_date=first), dict(id=1, ingestion_date=first, day="04"),            # the second was written late
            dict(id=2, ingestion_date=second, day="02"), dict(id=3, ingestion_date=None, day="04"),
            dict(id=4, ingestion_date=first, day="05"),                                            # alone in its partition
            dict(id=5, ingestion_date=None, year=None, month=None, day=None)]
    tables.append_silver(silver_rows(spark, rows), path)
    tables.register_silver(spark, "test_days", path)
    untouched = glob.glob(f"{path.removeprefix('file:')}/year=2026/month=05/day=02/*.parquet")
    rebuilt = silver_rows(spark, [dict(id=7, ingestion_date=first), dict(id=8, ingestion_date=first)])
    for _ in range(2):
        tables.replace_days(spark, "test_days", rebuilt)
        left = sorted((r["id"], r["day"]) for r in spark.table("test_days").collect())
        assert left == [(2, "02"), (3, "04"), (5, None), (7, "01"), (8, "01")]
    assert glob.glob(f"{path.removeprefix('file:')}/year=2026/month=05/day=02/*.parquet") == untouched != []
    tables.replace_days(spark, "test_days", rebuilt.limit(0))
    assert spark.table("test_days").count() == 5


def test_rebuilding_a_month_keeps_other_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    path = run_folder(spark, "test-month")
    history = spark.read.parquet(f"{folder}/silver_snapshots.parquet")
    tables.append_silver(history, path)
    tables.register_silver(spark, "test_month", path)
    got = jobs.rebuild_days(spark, folder, "test_month")
    rebuilt = jobs.silver_movies(spark, folder).where("ingestion_date between '2026-03-01' and '2026-03-31'")
    days = [r[0] for r in rebuilt.select("ingestion_date").distinct().collect()]
    want = history.where(F.col("ingestion_date").isNull() | ~F.col("ingestion_date").isin(days)).select(*got.columns).unionAll(rebuilt.select(*got.columns))
    assert got.count() == want.count() and days
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_new_fields_join_a_registered_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    path = run_folder(spark, "test-artwork")
    history = spark.read.parquet(f"{folder}/silver_snapshots.parquet")
    tables.append_silver(history, path)
    tables.register_silver(spark, "test_artwork", path)
    got = jobs.append_runs_with_artwork(spark, folder, path, "test_artwork")
    assert got.columns[-3:] == ["poster_path", "backdrop_path", "video"]
    before = got.columns[:-3]
    want = history.select(*before).unionAll(jobs.feed_to_silver(spark, folder).select(*before))
    assert got.select(*before).exceptAll(want).isEmpty() and want.exceptAll(got.select(*before)).isEmpty()
    assert not got.where("video is not null and poster_path is not null").isEmpty()
