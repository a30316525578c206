"""Date and time parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, for dates such as "Jan 15, 2026".
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO_STAMP = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_release_date(raw: Column) -> Column:
    """Raw release-date text to a ``timestamp_ntz``; unknown spellings and
    impossible calendar days give null.

    Accepted, after trimming white space: yyyy-MM-dd, yyyy-MM-ddTHH:mm:ss,
    yyyy, yyyy-MM, yyyy/MM/dd, MM/dd/yyyy, 'Jan 15, 2026' (any case) and
    yyyyMMdd.  Each form is recognised by one pattern and its parts are read
    at fixed places.
    """
    text = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    iso_day = text.rlike(r"^\d{4}([-/])\d{2}\1\d{2}$")
    iso_time = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    year_only = text.rlike(r"^\d{4}$")
    year_month = text.rlike(r"^\d{4}-\d{2}$")
    us_day = text.rlike(r"^\d{2}/\d{2}/\d{4}$")
    named = text.rlike(r"^[A-Za-z]{3} \d{1,2}, \d{4}$")
    compact = text.rlike(r"^\d{8}$")
    month_number = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.substring(text, 1, 3))
    ).cast("int")
    year = (
        F.when(iso_day | iso_time | year_only | year_month | compact, _int(text, 1, 4))
        .when(us_day, _int(text, 7, 4))
        .when(named, F.substring(text, -4, 4).cast("int"))
    )
    month = (
        F.when(iso_day | iso_time | year_month, _int(text, 6, 2))
        .when(year_only, F.lit(1))
        .when(us_day, _int(text, 1, 2))
        .when(named, F.when(month_number > 0, month_number))
        .when(compact, _int(text, 5, 2))
    )
    day = (
        F.when(iso_day | iso_time, _int(text, 9, 2))
        .when(year_only | year_month, F.lit(1))
        .when(us_day, _int(text, 4, 2))
        .when(named, F.regexp_extract(text, r"^[A-Za-z]{3} (\d{1,2}),", 1).cast("int"))
        .when(compact, _int(text, 7, 2))
    )
    hour = F.when(iso_time, _int(text, 12, 2)).otherwise(F.lit(0))
    minute = F.when(iso_time, _int(text, 15, 2)).otherwise(F.lit(0))
    second = F.when(iso_time, _int(text, 18, 2)).otherwise(F.lit(0))
    return F.when(year >= 1, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")))


def parse_ingestion_time(raw: Column) -> Column:
    """ISO-8601 run stamp text to a UTC ``timestamp_ntz``.

    Date and time are separated by ``T`` or a space, the fraction has 1 to 6
    digits and an offset (``Z``, ``+HH:MM``, ``-HH:MM``) is optional; a stamp
    without one is already UTC.  Any other text gives null.
    """
    rest = F.substring(raw, 20, 20)
    offset = F.regexp_extract(rest, r"([+-]\d{2}:\d{2})$", 1)
    fraction = F.regexp_extract(rest, r"^\.(\d{1,6})", 1)
    second = F.concat(F.substring(raw, 18, 2), F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    local = F.try_make_timestamp_ntz(
        _int(raw, 1, 4), _int(raw, 6, 2), _int(raw, 9, 2), _int(raw, 12, 2), _int(raw, 15, 2),
        second.cast("decimal(8,6)"),
    )
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        offset != "", sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    ).otherwise(F.lit(0))
    return F.when(raw.rlike(_ISO_STAMP), F.timestamp_add("MINUTE", -offset_minutes, local))


def date_parts(day: Column) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` strings of a date (null stays null)."""
    return [
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    ]


def iso_utc_text(ts: Column) -> Column:
    """A UTC timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` text."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
