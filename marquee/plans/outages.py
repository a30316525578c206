"""Scheduled fetches that left no Bronze file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.keys import decode_key, is_bronze_data_key

# Every feed is fetched on these days of the week (Monday is 0) at this hour.
FETCH_ZONE = "America/Mexico_City"
FETCH_DAYS = (0, 4)
FETCH_HOUR = 8
_A_MONDAY = "1970-01-05"


def due_number(instant: Column) -> Column:
    """The number of the last fetch due at or before a UTC instant."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(FETCH_ZONE), instant) - F.expr(f"INTERVAL {FETCH_HOUR} HOURS")
    day = F.datediff(local.cast("date"), F.lit(_A_MONDAY).cast("date"))
    passed = sum(((F.pmod(day, F.lit(7)) >= d).cast("int") for d in FETCH_DAYS), F.lit(-1))
    return (F.floor(day / 7) * len(FETCH_DAYS) + passed).cast("long")


def due_time(number: Column) -> Column:
    """When the fetch of that number was due, in UTC."""
    in_week = F.element_at(F.array(*[F.lit(d) for d in FETCH_DAYS]), (F.pmod(number, F.lit(len(FETCH_DAYS))) + 1).cast("int"))
    day = F.date_add(F.lit(_A_MONDAY).cast("date"), (F.floor(number / len(FETCH_DAYS)) * 7 + in_week).cast("int"))
    local = day.cast("timestamp_ntz") + F.expr(f"INTERVAL {FETCH_HOUR} HOURS")
    return F.convert_timezone(F.lit(FETCH_ZONE), F.lit("UTC"), local)


def missed_fetches(arrivals: DataFrame, prefix: str = config.BRONZE_PREFIX) -> DataFrame:
    """Every outage of every feed: first and last missed fetch, their number, and when the feed came back.

    Fetches are numbered, so an outage is a gap between the numbers of a feed's files
    that follow each other.  A feed that stopped for good has a gap up to the
    last fetch that was over when the newest file of any feed arrived.
    """
    keyed = arrivals.withColumn("key", decode_key(F.col("object_key"))).where(is_bronze_data_key(F.col("key"), prefix))
    feed = F.when(F.col("key").rlike("(^|/)feed=[^/]*/"), F.regexp_extract("key", "(?:^|/)feed=([^/]*)/", 1))
    fetched = keyed.groupBy(feed.alias("feed"), due_number(F.col("event_time")).alias("number")).agg(F.min("event_time").alias("at"))
    latest = keyed.agg(due_number(F.max("event_time"))).scalar()
    following = Window.partitionBy("feed").orderBy("number")
    gaps = fetched.select("feed", "number", F.lead("number").over(following).alias("next"), F.lead("at").over(following).alias("resumed_at"))
    gaps = gaps.withColumn("next", F.coalesce("next", latest)).where("next - number > 1")
    return gaps.select("feed", due_time(F.col("number") + 1).alias("first_missed"), due_time(F.col("next") - 1).alias("last_missed"),
                       (F.col("next") - F.col("number") - 1).alias("missed"), "resumed_at")
