"""Physical plans: filters and columns reach the scan, group limits sit on both
sides of the shuffle, the one-row means are broadcast, and nothing runs as a
Python UDF."""

import datetime as dt
import os

import pytest

from marquee import jobs
from marquee.operators import quality, snapshots
from marquee.plans import marts
from marquee.sources import tables
from marquee.workspace import read_table, run_folder


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_mart_scan_is_pruned_and_filtered(spark, small):
    text = plan(marts.genre_performance(read_table(spark, small, "silver_snapshots")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "overview" not in scan and "original_title" not in scan
    assert "GreaterThanOrEqual(ingestion_timestamp" in scan and "GreaterThanOrEqual(vote_count,100)" in scan
    assert text.count("WindowGroupLimit") == 2


def test_global_means_are_one_scalar_subquery(spark, small):
    text = plan(marts.overexposed_movies(read_table(spark, small, "silver_snapshots")))
    assert "Subquery" in text and "Join" not in text


def test_keep_first_limits_before_shuffle(spark, small):
    text = plan(quality.silver_movies(read_table(spark, small, "bronze_movies")))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["silver_movies", "genre_trend", "bronze_read", "project_source_fields",
                                  "decode_genres", "parse_release_date", "silver_rejects", "run_counts"])
def test_no_python_in_plans(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_window_prunes_partitions_of_a_stamp_dated_silver(spark, small):
    path = run_folder(spark, "test-pruning")
    tables.append_silver(quality.silver_movies(read_table(spark, small, "bronze_movies")), path)
    silver = tables.read_silver(spark, path)
    recent = snapshots.windowed(silver, dt.datetime(2026, 6, 1), partitioned_by_stamp_date=True)
    text = plan(recent)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    everything = silver.where("vote_count >= 100 AND ingestion_timestamp >= TIMESTAMP_NTZ'2026-05-02 00:00:00'")
    assert recent.count() == everything.count()


def test_scale_settings_size_shuffles_from_input():
    from marquee.settings import scale_settings
    small = scale_settings(10 * 1024 * 1024)
    huge = scale_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(huge["spark.sql.shuffle.partitions"]) == min(200_000, 100 * 1024 ** 4 // (256 * 1024 * 1024))
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_rejects_use_no_window(spark, small):
    text = plan(quality.silver_rejects(read_table(spark, small, "bronze_movies")))
    assert "Window" not in text and "HashAggregate" in text


def test_daily_change_reduces_before_its_window(spark, small):
    text = plan(marts.movie_daily_change(read_table(spark, small, "silver_snapshots")))
    window_at = text.index("Window [")
    assert "HashAggregate" in text[window_at:] or "ObjectHashAggregate" in text[window_at:] or "SortAggregate" in text[window_at:]
