"""A log of the live feed: every scheduled run is fetched once and kept as it came.

The feed only tells the present, so a run that was fetched can't be asked for again.
Its answers are therefore written down before anything is made of them.  The log is a
table of pages like any fetch log, and a stream for the jobs that follow it; these can
fail, restart or start over without a further request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import live
from marquee.streaming.live_marts import PAGES_SCHEMA


def scheduled_pages(spark: SparkSession, url: str, first_run: str, interval: int = 3600, **options) -> DataFrame:
    """The feed's pages as a stream, with a run every ``interval`` seconds; for more options see ``marquee.sources.live``."""
    live.register(spark)
    reader = spark.readStream.format("catalog_pages").options(url=url, first_run=first_run, interval=interval, **options)
    return reader.load()


def log_pages(pages: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Write a stream of pages to ``folder``.  Spark lists the files of each finished batch
    there, so readers see runs whole and a batch written before a failure isn't fetched again."""
    writer = pages.repartition("run_id").writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def follow_log(spark: SparkSession, folder: str) -> DataFrame:
    """The logged pages as a stream in which each run arrives whole."""
    return spark.readStream.schema(PAGES_SCHEMA).parquet(folder)
