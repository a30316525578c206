"""Titles to recommend beside a movie: close in genre, then well scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.genres import split_genres
from marquee.functions.scores import recommendation_total
from marquee.workspace import checkpointed


def _catalogue(silver: DataFrame, min_votes: int) -> DataFrame:
    """Each movie's newest snapshot as its score and sorted set of genres."""
    total = F.nanvl(recommendation_total(F.col("popularity"), F.col("vote_average"), F.col("vote_count")), F.lit(None).cast("double"))
    scored = silver.where(F.col("vote_count") >= min_votes).select("id", "ingestion_timestamp", "genres", total.alias("score"))
    newest = Window.partitionBy("id").orderBy(F.desc_nulls_last("ingestion_timestamp"), F.desc_nulls_last("score"), "genres")
    latest = scored.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    names = F.array_except(split_genres(F.col("genres")), F.array(F.lit(""), F.lit(config.UNKNOWN_GENRE)))
    return latest.select("id", "score", F.array_sort(names).alias("names")).where(F.size("names") > 0)


# Tasks over which the combinations that hold one genre are spread.
SPREAD = 16


def _meetings(leaders: DataFrame) -> DataFrame:
    """Every two combinations that share a genre, once for each genre they share.

    A common genre stands in many combinations.  They are dealt to several keys, each of
    which meets all others of the genre, so no single task compares them all.
    """
    part = F.pmod(F.xxhash64("names"), F.lit(SPREAD)).cast("int")
    a = leaders.select("name", "names", part.alias("part"))
    b = leaders.select("name", F.col("names").alias("other"), "score", "id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    return a.join(b, ["name", "part"])


def similar_movies(silver: DataFrame, k: int = 10, min_votes: int = config.MIN_VOTES) -> DataFrame:
    """Each movie's ``k`` best others by shared genres (shared / either's), then score, then id.

    Movies with the same genres have the same neighbours, so combinations of genres are
    compared, not movies.  Each combination offers its ``k + 1`` best movies, and needs
    only the ``k + 1`` combinations that are closest and have the best leader: a movie
    further down has as many better ones before it.  The one to spare is the movie itself.
    """
    movies = checkpointed(_catalogue(silver, min_votes))
    within = Window.partitionBy("names").orderBy(F.desc_nulls_last("score"), "id")
    best = checkpointed(movies.withColumn("place", F.row_number().over(within)).where(F.col("place") <= k + 1))

    leaders = best.where("place = 1").select("names", "score", "id", F.explode("names").alias("name"))
    shared = F.array_intersect("names", "other")
    # Combinations that share several genres meet once for each; the first counts.
    met = _meetings(leaders).where(F.col("name") == shared[0])
    compared = met.select("names", "other", "score", "id", (F.size(shared) / F.size(F.array_union("names", "other"))).alias("similarity"))
    order = [F.desc("similarity"), F.desc_nulls_last("score"), F.col("id")]
    by_names = Window.partitionBy("names").orderBy(*order)
    closest = compared.withColumn("_rank", F.row_number().over(by_names)).where(F.col("_rank") <= k + 1).select("names", "other", "similarity")

    members = closest.join(best.select(F.col("names").alias("other"), "score", "id"), "other")
    ranked = members.withColumn("place", F.row_number().over(by_names)).where(F.col("place") <= k + 1)
    lists = ranked.groupBy("names").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("id").alias("similar_id"), "similarity", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda m: m["similar_id"] != F.col("id")), 1, k)
    listed = movies.select("id", "names").join(lists, "names").select("id", F.posexplode(others).alias("at", "m"))
    return listed.select("id", (F.col("at") + 1).alias("rank"), "m.similar_id", "m.similarity", "m.score")
