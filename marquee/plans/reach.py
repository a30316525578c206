"""How many distinct movies a genre reached in any range of days, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.genres import split_genres
from marquee.operators.aggregates import REACH_SKETCH_LG_K

# A summary lists its movies while they are this few, so that small counts are exact.
LISTED_MOVIES = 100


def daily_reach(silver: DataFrame, min_votes: int = config.MIN_VOTES) -> DataFrame:
    """One summary per day and genre: snapshots, a sketch of the movies, and their ids while few.

    Snapshots are counted per movie first, so copies and popular titles fold before the sketches are made.
    """
    rows = silver.where((F.col("vote_count") >= min_votes) & F.col("ingestion_timestamp").isNotNull())
    named = rows.select(F.to_date("ingestion_timestamp").alias("day"), "id", F.explode(F.array_distinct(split_genres(F.col("genres")))).alias("genre"))
    movies = named.groupBy("day", "genre", "id").agg(F.count("*").alias("snapshots"))
    summaries = movies.groupBy("day", "genre").agg(F.sum("snapshots").alias("snapshots"), F.hll_sketch_agg("id", REACH_SKETCH_LG_K).alias("sketch"))
    nth = F.row_number().over(Window.partitionBy("day", "genre").orderBy("id"))
    some = movies.select("day", "genre", "id", nth.alias("nth")).where(F.col("nth") <= LISTED_MOVIES + 1)
    few = some.groupBy("day", "genre").agg(F.collect_list("id").alias("ids")).where(F.size("ids") <= LISTED_MOVIES)
    return summaries.join(few, ["day", "genre"], "left").select("day", "genre", "snapshots", "sketch", "ids")


def store_daily_reach(silver: DataFrame, path: str) -> None:
    """Write the summaries by day; days that are written again are replaced."""
    summaries = daily_reach(silver).hint("rebalance", "day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def merged_reach(summaries: DataFrame, *keys: str) -> DataFrame:
    """Distinct movies and snapshots of all summaries with the same ``keys``.

    The sketches are within about one percent.  Where every summary lists its movies and
    together they are fewer than ``LISTED_MOVIES``, they are counted.
    """
    merged = summaries.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"), F.sum("snapshots").alias("snapshots"),
        F.bool_and(F.col("ids").isNotNull()).alias("listed"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"),
    )
    few = F.col("listed") & (F.size("ids") <= LISTED_MOVIES)
    return merged.select(*keys, F.when(few, F.size("ids")).otherwise(F.col("estimate")).cast("long").alias("approx_movies"), "snapshots")


def reach_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Each genre's reach from one day to another, both included."""
    return merged_reach(summaries.where(F.col("day").between(first_day, last_day)), "genre")


def reach_trend(summaries: DataFrame, days: int = config.WINDOW_DAYS) -> DataFrame:
    """Each genre's reach in the ``days`` up to every day that has snapshots."""
    dated = summaries.select("day").distinct().withColumnRenamed("day", "as_of_date")
    seen = summaries.withColumn("as_of_date", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return merged_reach(seen.join(dated, "as_of_date", "left_semi"), "as_of_date", "genre")
