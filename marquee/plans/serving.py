"""Dashboard reads over the marts: ordered listings, top-k, KPIs and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.workspace import checkpointed


def number_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` and add its 1-based place in that order, without a
    single-partition window.

    The sort range-partitions the rows; each row's place is its partition's
    offset (a prefix sum over per-partition counts, one row per partition)
    plus its index inside the partition.  The sorted rows are checkpointed
    first so that counting and numbering see the same partitions.
    """
    cols = df.columns
    tagged = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_index") + 1).cast("int").alias(name), *cols
    )
    return numbered.sortWithinPartitions(name)


def sorted_by(df: DataFrame, score: str, key: str) -> DataFrame:
    """All rows by ``score`` descending (nulls last), ties by ``key`` ascending."""
    return number_in_order(df, [F.col(score).desc_nulls_last(), F.col(key).asc()])


def top_k(ranking: DataFrame, k: int = 10, score: str = "recommendation_score", key: str = "id",
          columns: tuple[str, ...] = ("id", "title", "genres", "recommendation_score")) -> DataFrame:
    """The ``k`` highest-scored rows (ties to the smaller key), numbered 1 to k."""
    best = ranking.where(F.col(score).isNotNull()).orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    place = F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(key).asc())).cast("int")
    return best.select(place.alias("position"), *columns).orderBy("position")


def dashboard_kpis(movie_ranking: DataFrame, genre_performance: DataFrame, overexposed: DataFrame) -> DataFrame:
    """Five headline figures: one aggregate over the ranking, plus the two other
    marts' row counts as scalar subqueries."""
    genres = genre_performance.agg(F.count(F.lit(1))).scalar()
    over = overexposed.agg(F.count(F.lit(1))).scalar()
    return movie_ranking.agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.avg("vote_average").alias("avg_rating"),
        F.avg("popularity").alias("avg_popularity"),
    ).select("*", genres.alias("total_genres"), over.alias("total_overexposed"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A few unchanged rows, to check that a table loads."""
    return df.limit(n)
