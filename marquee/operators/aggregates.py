"""Per-genre aggregates behind the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.scores import round2


def movie_count(exploded: DataFrame):
    """Distinct movies per group: a sum of first-occurrence flags when each movie
    has one row (one hash aggregate), else a distinct count."""
    if "first_in_row" in exploded.columns:
        return F.count(F.when(F.col("first_in_row"), 1)).alias("movie_count")
    return F.count_distinct("id").alias("movie_count")


def genre_stats(exploded: DataFrame) -> DataFrame:
    """Distinct movies and unrounded means per genre (a repeated name weighs twice
    in the means but counts once in ``movie_count``)."""
    return exploded.groupBy("genre").agg(
        movie_count(exploded),
        F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.avg("vote_average").alias("avg_rating"),
        F.avg("vote_count").alias("avg_votes"),
    )


def global_means(latest: DataFrame, *by: str) -> DataFrame:
    """One row (for each value of ``by``): mean popularity and rating over the movies, each counted once."""
    return latest.groupBy(*by).agg(F.avg("popularity").alias("avg_popularity"), F.avg("vote_average").alias("avg_rating"))


def genre_daily_mean(exploded: DataFrame, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Rounded mean popularity per genre and calendar day of the stamp."""
    return exploded.groupBy("genre", F.to_date(ts_col).alias("ingestion_date")).agg(
        round2(F.avg("popularity")).alias("avg_popularity")
    )


def first_last_by_day(daily: DataFrame, min_days: int = config.MIN_TREND_DAYS, by: tuple[str, ...] = ()) -> DataFrame:
    """Each genre's value on its first and last day (for each value of ``by``), for genres seen on enough days."""
    return (
        daily.groupBy(*by, "genre")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.min_by("avg_popularity", "ingestion_date").alias("first_popularity"),
            F.max_by("avg_popularity", "ingestion_date").alias("last_popularity"),
            F.count(F.lit(1)).alias("days_observed"),
        )
        .where(F.col("days_observed") >= min_days)
    )


# Sketch size (log2 of buckets) of the reach estimate: relative error about 0.8%.
REACH_SKETCH_LG_K = 14
# Genres whose estimate falls below this are counted exactly instead.
REACH_EXACT_BELOW = 1000


def approx_genre_reach(exploded: DataFrame, lg_k: int = REACH_SKETCH_LG_K,
                       exact_below: int = REACH_EXACT_BELOW) -> DataFrame:
    """Estimated distinct movies and exact snapshot count per genre.

    Each genre is summarised by an HLL sketch, merged across tasks.  Small
    genres, where a sketch's error is a large share of the count, are then
    recounted exactly; only their rows take part in that second pass.
    """
    sketched = exploded.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("estimate"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    small = sketched.where(F.col("estimate") < exact_below).select("genre")
    exact = exploded.join(small, "genre", "left_semi").groupBy("genre").agg(F.count_distinct("id").alias("exact"))
    return sketched.join(exact, "genre", "left").select(
        "genre",
        F.coalesce("exact", "estimate").cast("long").alias("approx_movies"),
        "snapshots",
    )
