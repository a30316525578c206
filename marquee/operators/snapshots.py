"""Choosing which Silver snapshots the marts read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config


def to_instant(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text as an instant (UTC, no zone).

    A value with an offset is converted; one without is already UTC.
    """
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    instant = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return instant.astimezone(dt.timezone.utc).replace(tzinfo=None) if instant.tzinfo else instant


def resolve_as_of(silver: DataFrame, as_of=None, ts_col: str = "ingestion_timestamp") -> dt.datetime:
    """The instant the marts describe: ``as_of`` when given, else the newest stamp
    in the history (one aggregate), so a rebuild reproduces the last refresh."""
    if as_of is not None:
        return to_instant(as_of)
    newest = silver.agg(F.max(ts_col)).first()[0]
    return to_instant(newest) if newest is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def recent_window(silver: DataFrame, as_of: dt.datetime, days: int = config.WINDOW_DAYS,
                  ts_col: str = "ingestion_timestamp", partitioned_by_stamp_date: bool = False) -> DataFrame:
    """Snapshots stamped at or after ``as_of - days``; no upper bound, null fails.

    When the table is partitioned by the stamp's date, the same bound on the
    partition columns lets the scan skip old partitions.
    """
    cutoff = to_instant(as_of) - dt.timedelta(days=days)
    # Built from text, so the bound is the same whatever the session time zone.
    out = silver.where(F.col(ts_col) >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    if partitioned_by_stamp_date:
        part_day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
        out = out.where(part_day >= F.lit(cutoff.date()))
    return out


def windowed(silver: DataFrame, as_of: dt.datetime, days: int = config.WINDOW_DAYS,
             min_votes: int = config.MIN_VOTES, **kwargs) -> DataFrame:
    """Recent snapshots with enough votes: the rows every mart starts from."""
    return recent_window(silver, as_of, days, **kwargs).where(F.col("vote_count") >= min_votes)


# Newest first; snapshots sharing a stamp are ordered by these, all descending
# with nulls last, so the choice never depends on how rows are partitioned.
TIE_BREAK = ["vote_count", "popularity", "vote_average", "genres", "title"]


def newest_first(columns: list[str], ts_col: str = "ingestion_timestamp") -> list:
    return [F.col(c).desc_nulls_last() for c in [ts_col, *TIE_BREAK] if c in columns]


def latest_per_key(df: DataFrame, key: str = "id", ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Each key's row with the greatest stamp.

    ``row_number() == 1`` becomes a group limit that Spark applies before and
    after the shuffle, so a key with many snapshots sends one row per task.
    """
    newest = Window.partitionBy(key).orderBy(*newest_first(df.columns, ts_col))
    return df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")
