"""The per-genre reach estimate: within 5% on a large genre, exact on small ones."""

import os

from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.aggregates import approx_genre_reach


def test_large_genre_within_five_percent(spark):
    big = spark.range(0, 60000).select(F.col("id"), F.lit("Big").alias("genre"))
    repeats = spark.range(0, 60000, 3).select(F.col("id"), F.lit("Big").alias("genre"))
    small = spark.range(0, 99).select((F.col("id") * 7919).alias("id"), F.lit("Small").alias("genre"))
    got = {r["genre"]: r for r in approx_genre_reach(big.unionByName(repeats).unionByName(small)).collect()}
    assert abs(got["Big"]["approx_movies"] - 60000) <= 0.05 * 60000
    assert got["Big"]["snapshots"] == 80000
    assert got["Small"]["approx_movies"] == 99 and got["Small"]["snapshots"] == 99


def test_reach_on_history_matches_exact_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r["genre"]: (r["approx_movies"], r["snapshots"]) for r in jobs.approx_genre_reach(spark, tables).collect()}
    silver = spark.read.parquet(os.path.join(tables, "silver_snapshots.parquet")).where("vote_count >= 100")
    pieces = silver.select("id", F.explode(F.split("genres", ",")).alias("g")).select("id", F.trim("g").alias("genre"))
    exact = {r["genre"]: (r["n"], r["s"]) for r in pieces.groupBy("genre").agg(
        F.count_distinct("id").alias("n"), F.count(F.lit(1)).alias("s")).collect()}
    assert got.keys() == exact.keys()
    for genre, (n, s) in exact.items():
        approx, snaps = got[genre]
        assert snaps == s
        assert approx == n if n < 100 else abs(approx - n) <= 0.05 * n
