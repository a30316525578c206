"""Per genre and day mean popularity of all Silver snapshots, kept current by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.scores import round2
from marquee.operators.genres import explode_genres
from marquee.streaming.upsert import upsert_partitions


def genre_day_means(silver_stream: DataFrame, min_votes: int = config.MIN_VOTES) -> DataFrame:
    """Running aggregate: snapshots and mean popularity per (genre, day).

    No watermark: a late row still updates its own day, and the state holds
    one small record per genre and day.
    """
    rows = silver_stream.where(
        (F.col("vote_count") >= min_votes) & F.col("ingestion_timestamp").isNotNull()
    ).select("genres", "popularity", F.to_date("ingestion_timestamp").alias("day"))
    return explode_genres(rows).groupBy("genre", "day").agg(
        F.count(F.lit(1)).alias("snapshots"), round2(F.avg("popularity")).alias("avg_popularity")
    )


def _emit(updated: DataFrame, path: str) -> None:
    rows = updated.select("genre", "day", "snapshots", "avg_popularity")
    upsert_partitions(rows, path, ["genre", "day"], "day", [F.col("_incoming").desc()])


def start_genre_day_means(silver_stream: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True, min_votes: int = config.MIN_VOTES):
    """Start the stream; each micro-batch's updated (genre, day) rows replace the
    stored ones, rewriting only the days they touch."""
    writer = (
        genre_day_means(silver_stream, min_votes)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _epoch: _emit(df, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_genre_day_means(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("genre", "day", "snapshots", "avg_popularity")
