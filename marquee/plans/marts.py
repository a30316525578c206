"""The four Gold marts, each a declarative plan over the Silver history.

All marts read the same window: snapshots with enough votes stamped within
``days`` before ``as_of``.  Three of them then keep each movie's newest
snapshot; the trend mart uses every windowed snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.scores import performance_score, recommendation_score, round2
from marquee.operators.aggregates import first_last_by_day, genre_daily_mean, global_means, movie_count
from marquee.operators.genres import explode_genres
from marquee.operators.snapshots import TIE_BREAK, latest_per_key, resolve_as_of, windowed
from marquee.schemas import (
    GENRE_PERFORMANCE_COLUMNS,
    GENRE_TREND_COLUMNS,
    LATEST_COLUMNS,
    MOVIE_RANKING_COLUMNS,
    OVEREXPOSED_COLUMNS,
)
from marquee.workspace import checkpointed

# Columns of the newest snapshot that any mart publishes.
_LATEST_KEEP = ["id", "title", "genres", "release_date", "original_language", "popularity",
                "vote_average", "vote_count", "ingestion_timestamp"]


def mart_inputs(silver: DataFrame, as_of=None, days: int = config.WINDOW_DAYS,
                min_votes: int = config.MIN_VOTES, **kwargs) -> tuple[DataFrame, DataFrame]:
    """(windowed snapshots, newest snapshot per movie) for one ``as_of``."""
    instant = resolve_as_of(silver, as_of)
    recent = windowed(silver, instant, days, min_votes, **kwargs)
    latest = latest_per_key(recent.select(*_LATEST_KEEP))
    return recent, latest


def latest_snapshots(silver: DataFrame, as_of=None, **kwargs) -> DataFrame:
    _, latest = mart_inputs(silver, as_of, **kwargs)
    return latest.select(*LATEST_COLUMNS)


def exploded_latest(latest: DataFrame, mark_first: bool = False) -> DataFrame:
    cols = ["id", "genre", "popularity", "vote_average", "vote_count"] + (["first_in_row"] if mark_first else [])
    return explode_genres(latest, mark_first=mark_first).select(*cols)


def genre_performance_from_latest(latest: DataFrame) -> DataFrame:
    """Published means are rounded from exact sums; the score uses the unrounded means."""
    exploded = exploded_latest(latest, mark_first=True)
    return exploded.groupBy("genre").agg(
        movie_count(exploded),
        round2(F.avg("popularity")).alias("avg_popularity"),
        round2(F.max("popularity")).alias("max_popularity"),
        round2(F.avg("vote_average")).alias("avg_rating"),
        round2(F.avg("vote_count")).alias("avg_votes"),
        performance_score(F.avg("popularity"), F.avg("vote_average"), F.avg("vote_count")).alias("performance_score"),
    ).select(*GENRE_PERFORMANCE_COLUMNS)


def movie_ranking_from_latest(latest: DataFrame, *by: str) -> DataFrame:
    score = recommendation_score(F.col("popularity"), F.col("vote_average"), F.col("vote_count"))
    return latest.withColumn("recommendation_score", score).select(*by, *MOVIE_RANKING_COLUMNS)


def compare_to_global_from_latest(latest: DataFrame) -> DataFrame:
    """Newest snapshots more popular yet lower rated than the means of all of them.

    The means are one scalar subquery (a struct of both), computed once and
    shipped to every task as a value, so no join is needed.
    """
    means = global_means(latest).select(F.struct("avg_popularity", "avg_rating")).scalar()
    paired = latest.withColumns(
        {"avg_popularity": means.getField("avg_popularity"), "avg_rating": means.getField("avg_rating")}
    )
    return paired.where(is_overexposed())


def is_overexposed() -> Column:
    return (F.col("popularity") > F.col("avg_popularity")) & (F.col("vote_average") < F.col("avg_rating"))


def overexposed_from_latest(latest: DataFrame) -> DataFrame:
    return compare_to_global_from_latest(latest).select(*OVEREXPOSED_COLUMNS)


def genre_trend_from_recent(recent: DataFrame, min_days: int = config.MIN_TREND_DAYS) -> DataFrame:
    daily = genre_daily_mean(explode_genres(recent.select("genres", "popularity", "ingestion_timestamp")))
    return genre_trend_from_daily(daily, min_days)


def genre_trend_from_daily(daily: DataFrame, min_days: int = config.MIN_TREND_DAYS, by: tuple[str, ...] = ()) -> DataFrame:
    ends = first_last_by_day(daily, min_days, by)
    return ends.withColumn(
        "popularity_change", round2(F.col("last_popularity") - F.col("first_popularity"))
    ).select(*by, *GENRE_TREND_COLUMNS)


def genre_performance(silver: DataFrame, as_of=None, **kwargs) -> DataFrame:
    """Which genres perform best: per-genre counts, rounded means and score."""
    _, latest = mart_inputs(silver, as_of, **kwargs)
    return genre_performance_from_latest(latest)


def movie_ranking(silver: DataFrame, as_of=None, **kwargs) -> DataFrame:
    """Every recent movie's newest snapshot with its recommendation score."""
    _, latest = mart_inputs(silver, as_of, **kwargs)
    return movie_ranking_from_latest(latest)


def overexposed_movies(silver: DataFrame, as_of=None, **kwargs) -> DataFrame:
    """Recent movies more popular than average but rated below average.

    The newest snapshots feed both the means and the comparison, so they are
    materialised once (one row per movie) instead of re-reading the window.
    """
    _, latest = mart_inputs(silver, as_of, **kwargs)
    return overexposed_from_latest(checkpointed(latest))


def genre_trend(silver: DataFrame, as_of=None, min_days: int = config.MIN_TREND_DAYS, **kwargs) -> DataFrame:
    """Change of each genre's daily mean popularity between its first and last day."""
    recent, _ = mart_inputs(silver, as_of, **kwargs)
    return genre_trend_from_recent(recent, min_days)


def movie_daily_change(silver: DataFrame, as_of=None, **kwargs) -> DataFrame:
    """Each recent movie's last snapshot per day, with the popularity change since
    its previous observed day in the window.

    Snapshots are first reduced to one per (movie, day), a partial aggregate,
    so the per-movie window that finds the previous day sees at most one row
    per day, however many snapshots a popular title has.
    """
    recent, _ = mart_inputs(silver, as_of, **kwargs)
    daily = recent.groupBy("id", F.to_date("ingestion_timestamp").alias("day")).agg(
        F.max_by(F.struct("popularity", "vote_average", "vote_count"),
                 F.struct("ingestion_timestamp", *TIE_BREAK)).alias("s"))
    before = Window.partitionBy("id").orderBy("day")
    return daily.select(
        "id", "day", "s.popularity", "s.vote_average", "s.vote_count",
        F.lag("day").over(before).alias("previous_day"),
        round2(F.col("s.popularity") - F.lag("s.popularity").over(before)).alias("popularity_change"),
    )


MARTS = {
    "genre_performance": lambda recent, latest: genre_performance_from_latest(latest),
    "movie_ranking": lambda recent, latest: movie_ranking_from_latest(latest),
    "overexposed_movies": lambda recent, latest: overexposed_from_latest(latest),
    "genre_trend": lambda recent, latest: genre_trend_from_recent(recent),
}


def all_marts(silver: DataFrame, as_of=None, **kwargs) -> dict[str, DataFrame]:
    """The four marts for one ``as_of``, sharing one window and one latest step."""
    recent, latest = mart_inputs(silver, as_of, **kwargs)
    latest = checkpointed(latest)
    return {name: build(recent, latest) for name, build in MARTS.items()}
