"""Health of the Silver history and of the Bronze files, for the data team's review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.json_fields import json_type, typed_fields
from marquee.operators.quality import passes_gate
from marquee.schemas import BRONZE_FIELDS, MOVIE_FIELDS, PARTITION_COLUMNS
from marquee.sources.bronze import BAD, RECORD, bronze_files, classify_lines
from marquee.sources.feed import page_items
from marquee.sources.tables import partition_date, possible_copies, same_partition


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """Per partition: rows, exact copies, missing metrics and stamps, unparsed
    release dates and how many days after the snapshot the partition was written.

    Only rows that can have a copy are compared whole.
    """
    _, candidates = possible_copies(silver)
    groups = candidates.groupBy(*silver.columns).agg((F.count("*") - 1).alias("copies"))
    copies = groups.groupBy(*PARTITION_COLUMNS).agg(F.sum("copies").alias("copies"))

    def rows_without(column):
        return F.count(F.when(F.col(column).isNull(), 1))

    totals = silver.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        rows_without("popularity").alias("null_popularity"),
        rows_without("vote_average").alias("null_rating"),
        rows_without("ingestion_timestamp").alias("null_stamp"),
        rows_without("release_date").alias("unparsed_release_date"),
        F.max(F.datediff(partition_date(silver), F.col("ingestion_date"))).alias("max_days_late"),
    )
    return totals.join(copies, same_partition(totals, copies), "left").select(
        *[totals[p] for p in PARTITION_COLUMNS], "row_count", F.coalesce("copies", F.lit(0)).alias("copies"),
        "null_popularity", "null_rating", "null_stamp", "unparsed_release_date", "max_days_late",
    )


def _folder_date(path):
    """The date in ``year=YYYY/month=MM/day=DD`` folders; null if there is none or it is no real date."""
    folders = r"(?:^|/)year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"
    part = lambda i: F.when(path.rlike(folders), F.regexp_extract(path, folders, i)).cast("int")
    return F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")).cast("date")


def quarantine_report(lines: DataFrame, prefix: str = config.BRONZE_PREFIX, min_votes: int = config.MIN_VOTES) -> DataFrame:
    """Why rows of each Bronze data file are missing from Silver.

    A file with a malformed line is rejected whole and listed with the first such
    line.  An accepted file is listed with its records, those that fail the gate and
    those that repeat the id of an earlier passing record.
    """
    classified = classify_lines(bronze_files(lines, prefix))
    fields = [(name, kind) for name, kind in BRONZE_FIELDS if name in ("id", "title", "vote_count")]
    rows = classified.select("file_path", "line_no", "line", "kind", *typed_fields(F.col("obj"), fields))
    bad, record, passes = F.col("kind") == BAD, F.col("kind") == RECORD, passes_gate(min_votes)
    files = rows.groupBy("file_path").agg(
        F.min(F.when(bad, F.struct("line_no", "line"))).alias("bad"),
        F.count(F.when(record, 1)).alias("records"),
        F.count(F.when(record & ~passes, 1)).alias("failed_gate"),
        (F.count(F.when(record & passes, 1)) - F.count_distinct(F.when(record & passes, F.col("id")))).alias("duplicates"),
    )
    rejected = F.col("bad").isNotNull()
    return files.select(
        _folder_date(F.col("file_path")).alias("day"), "file_path", rejected.alias("rejected"),
        F.col("bad.line_no").cast("int").alias("bad_line_no"), F.col("bad.line").alias("bad_line"),
        *[F.when(~rejected, F.col(c)).alias(c) for c in ("records", "failed_gate", "duplicates")],
    )


# How the feed writes values of each column type.
_WRITTEN_AS = {"string": "string", "boolean": "boolean", "array<int>": "array"}


def feed_schema_report(pages: DataFrame) -> DataFrame:
    """Per key of the feed's movies and type of its values: how many movies, and since and until when.

    A known field that a movie lacks counts as ``missing``, so each known field's
    counts add up to all movies.  New keys have no expected type.
    """
    expected = {name: _WRITTEN_AS.get(kind.simpleString(), "number") for name, kind in MOVIE_FIELDS}
    movies = page_items(pages).where(json_type(F.col("item")) == "object").select(
        "fetched_at", F.try_variant_get("item", "$", "map<string,variant>").alias("members"))
    present = F.transform(F.map_entries("members"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    absent = F.array_except(F.array(*[F.lit(name) for name in expected]), F.map_keys("members"))
    missing = F.transform(absent, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
    seen = movies.select("fetched_at", F.inline(F.concat(present, missing)))
    types = F.create_map(*[F.lit(text) for pair in expected.items() for text in pair])
    return seen.groupBy("field", "json_type").agg(
        F.count("*").alias("movies"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    ).select("field", "json_type", F.try_element_at(types, F.col("field")).alias("expected_type"), "movies", "first_seen", "last_seen")
