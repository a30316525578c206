"""The recent catalogue by genre, language and release year, with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.genres import split_genres
from marquee.operators.snapshots import resolve_as_of, windowed


def _newest(silver: DataFrame, as_of, days: int, min_votes: int) -> DataFrame:
    """Each recent movie's newest snapshot; NaN counts as missing."""
    known = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    rows = windowed(silver, resolve_as_of(silver, as_of), days, min_votes).select(
        "id", "ingestion_timestamp", known("popularity"), known("vote_average"), "release_date", "original_language", "genres"
    )
    order = [F.col(c).desc_nulls_last() for c in rows.columns[1:]]
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy(*order))).where("nth = 1")


def catalogue_breakdown(silver: DataFrame, as_of=None, days: int = config.WINDOW_DAYS, min_votes: int = config.MIN_VOTES) -> DataFrame:
    """Movies and mean popularity and rating for every combination of the three dimensions.

    A movie counts once in each group, also where genres are left out: those groups are
    made from one row per movie, the others from one per movie and distinct genre.
    """
    movies = _newest(silver, as_of, days, min_votes).select(
        "popularity", "vote_average", "original_language", F.year("release_date").alias("release_year"), F.array_distinct(split_genres(F.col("genres"))).alias("names")
    )
    dimensions = ["genre", "original_language", "release_year"]

    def grouped(rows, by_genre):
        sets = [[d for d, chosen in zip(dimensions, (by_genre, *others)) if chosen] for others in product((True, False), repeat=2)]
        measures = [F.count("*").alias("movies"), F.avg("popularity").alias("avg_popularity"), F.avg("vote_average").alias("avg_rating")]
        flags = [(F.grouping(d) == 0).alias(flag) for d, flag in zip(dimensions, ("by_genre", "by_language", "by_year"))]
        return rows.groupingSets([[F.col(c) for c in s] for s in sets], *dimensions).agg(*flags, *measures)

    every = grouped(movies.withColumn("genre", F.explode_outer("names")), True).unionByName(grouped(movies.withColumn("genre", F.lit(None).cast("string")), False))
    return every.select("by_genre", "by_language", "by_year", *dimensions, "movies", "avg_popularity", "avg_rating")
