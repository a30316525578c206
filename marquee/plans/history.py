"""What each movie was called and how it was described at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DESCRIPTION = ["title", "original_title", "release_date", "original_language", "genres", "adult"]


def movie_history(silver: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Validity periods of every movie's description.

    Neighbouring snapshots with the same description make one period, which lasts until
    the next begins.  ``silver`` also names each row's batch; of a movie's rows with
    one stamp, that of the first batch counts.  The rows are first cut to one per movie
    and stamp, so a movie's window holds as many rows as there were fetch runs.
    """
    described = silver.where(F.col("ingestion_timestamp").isNotNull()).select("id", "ingestion_timestamp", batch_col, F.struct(*DESCRIPTION).alias("description"))
    counted = described.groupBy("id", "ingestion_timestamp").agg(F.min_by("description", batch_col).alias("description"))
    in_time = Window.partitionBy("id").orderBy("ingestion_timestamp")
    begins = ~F.col("description").eqNullSafe(F.lag("description").over(in_time))
    numbered = counted.withColumn("begins", begins).withColumn("period", F.count(F.when(F.col("begins"), 1)).over(in_time))
    periods = numbered.groupBy("id", "period").agg(
        F.min_by("description", "ingestion_timestamp").alias("description"), F.min("ingestion_timestamp").alias("valid_from"), F.count("*").alias("snapshots")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return periods.select("id", "description.*", "valid_from", until.alias("valid_to"), "snapshots")


def described_then(rows: DataFrame, history: DataFrame, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """``rows`` (id and a stamp) with the description that was valid at their stamp; nulls before a movie's first period."""
    periods = history.select(F.col("id").alias("_id"), *[F.col(c).alias(f"{c}_then") for c in DESCRIPTION], "valid_from", "valid_to")
    then = (F.col(ts_col) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(ts_col) < F.col("valid_to")))
    return rows.join(periods, (rows["id"] == periods["_id"]) & then, "left").drop("_id", "valid_from", "valid_to")
