"""Current catalog: each movie's newest Silver snapshot, merged as Silver grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.snapshots import latest_per_key, newest_first
from marquee.schemas import LATEST_COLUMNS
from marquee.streaming.upsert import existing_rows, upsert_partitions

# A new catalog is split into this many id buckets; a micro-batch rewrites only the
# buckets its movies fall in.  Choose more for a catalog of many gigabytes.
CATALOG_BUCKETS = 64


def newest_in_batch(batch: DataFrame, buckets: int = CATALOG_BUCKETS) -> DataFrame:
    rows = batch.where(F.col("ingestion_timestamp").isNotNull()).select(*LATEST_COLUMNS)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    return latest_per_key(rows).withColumns({"buckets": F.lit(buckets), "bucket": bucket})


def _stored_buckets(spark: SparkSession, path: str) -> int | None:
    stored = existing_rows(spark, path, "buckets int")
    row = stored.first() if stored is not None else None
    return row["buckets"] if row else None


def merge_into_catalog(batch: DataFrame, path: str, buckets: int = CATALOG_BUCKETS) -> None:
    """A newer snapshot replaces the stored one; an older or equally old one does not.

    A catalog keeps the number of buckets that it was created with.
    """
    buckets = _stored_buckets(batch.sparkSession, path) or buckets
    upsert_partitions(
        newest_in_batch(batch, buckets), path, ["id"], "bucket",
        [*newest_first(LATEST_COLUMNS), F.col("_incoming").asc()],
    )


def start_catalog_upsert(silver_stream: DataFrame, catalog_path: str, checkpoint: str,
                         available_now: bool = True, buckets: int = CATALOG_BUCKETS):
    """Start the stream that keeps the catalog at ``catalog_path`` current."""
    writer = (
        silver_stream.writeStream.foreachBatch(lambda df, _epoch: merge_into_catalog(df, catalog_path, buckets))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LATEST_COLUMNS)
