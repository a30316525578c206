"""Snapshots whose popularity breaks with the movie's recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config

DAY = 86_400_000_000


def popularity_anomalies(silver: DataFrame, days: int = config.WINDOW_DAYS, min_observed: int = 5, limit: float = 3.0,
                         min_votes: int = config.MIN_VOTES) -> DataFrame:
    """Observations more than ``limit`` standard deviations from their past ``days``.

    A movie's rows with one stamp are one observation, its highest popularity, so
    copies are folded before the shuffle.  Only earlier observations count.
    """
    popularity = F.col("popularity")
    finite = popularity.isNotNull() & (F.abs(popularity) < float("inf"))
    rows = silver.where((F.col("vote_count") >= min_votes) & F.col("ingestion_timestamp").isNotNull() & finite)
    seen = rows.groupBy("id", "ingestion_timestamp").agg(F.max("popularity").alias("popularity"))
    timed = seen.withColumn("at", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingestion_timestamp")))
    past = Window.partitionBy("id").orderBy("at").rangeBetween(-days * DAY, -1)
    compared = timed.select(
        "id", "ingestion_timestamp", "popularity", F.count("popularity").over(past).alias("observed"),
        F.avg("popularity").over(past).alias("usual_popularity"), F.stddev_samp("popularity").over(past).alias("spread"),
    )
    return compared.where((F.col("observed") >= min_observed) & (F.abs(popularity - F.col("usual_popularity")) > limit * F.col("spread")))
