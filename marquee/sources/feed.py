"""Catalogue feed pages: run checks, flattening and Bronze rows.

A fetch run requests pages 1 to 5 of the feed.  A run is usable only when
every one of its pages answered 200; a single failed page voids the run, so
nothing of it reaches Bronze.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions.dates import date_parts, iso_utc_text
from marquee.functions.json_fields import as_integer, parse_object, with_typed_fields
from marquee.schemas import MOVIE_FIELDS

OK = 200


def paged_source(pages: DataFrame) -> DataFrame:
    """Pages of runs whose pages all answered 200, bodies unchanged.

    Only the ids of failed runs are joined, so the bodies stay where they are.
    """
    usable = pages.join(failed_runs(pages), "run_id", "left_anti")
    return usable.select("run_id", F.col("page").alias("source_page"), "body")


def failed_runs(pages: DataFrame) -> DataFrame:
    """Runs with at least one unsuccessful page, and how many."""
    return (
        pages.groupBy("run_id")
        .agg(F.count(F.when(F.col("status") != OK, 1)).alias("error_pages"))
        .where(F.col("error_pages") > 0)
    )


def _results(body) -> F.Column:
    return F.try_variant_get(parse_object(body), "$.results", "array<variant>")


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of the ``results`` array of every 200 page, with its
    0-based index; a body without a results array gives none."""
    return pages.where(F.col("status") == OK).select(
        "fetch_id", "run_id", F.col("page").alias("source_page"), "fetched_at",
        F.posexplode(_results(F.col("body"))).alias("position", "item"),
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    return page_items(pages).select(
        "fetch_id", "run_id", "source_page", F.col("position").cast("int"), _movie_id(F.col("item")).alias("id")
    )


def project_source_fields(pages: DataFrame) -> DataFrame:
    """The eleven known movie fields of every listed movie, typed; other keys dropped."""
    items = page_items(pages).withColumn("position", F.col("position").cast("int"))
    return with_typed_fields(items, "item", MOVIE_FIELDS, ["fetch_id", "position"])


def _movie_id(item) -> F.Column:
    return as_integer(F.try_variant_get(item, "$.id", "variant"))


def run_items(pages: DataFrame, part=lambda item: item) -> DataFrame:
    """Movies of usable runs with their 0-based place in the run (pages ascending,
    then array order) and the run's stamp (its earliest fetch).

    ``part`` takes what is needed of a movie, so the rest of it is not shuffled.
    """
    results = F.transform(_results(F.col("body")), part)
    parsed = pages.select("run_id", "page", "status", "fetched_at", results.alias("results"))
    run = Window.partitionBy("run_id")
    before = run.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    staged = parsed.withColumns(
        {
            "run_ok": F.bool_and(F.col("status") == OK).over(run),
            "run_started_at": F.min("fetched_at").over(run),
            "offset": F.coalesce(F.sum(F.coalesce(F.array_size("results"), F.lit(0))).over(before), F.lit(0)),
        }
    ).where("run_ok")
    return staged.select(
        "run_id", F.col("page").alias("source_page"), "run_started_at", "offset",
        F.posexplode("results").alias("index", "item"),
    ).withColumn("position", (F.col("offset") + F.col("index")).cast("int"))


def stamp_ingestion(pages: DataFrame) -> DataFrame:
    """Each movie of a usable run with its page and the run's single stamp text."""
    return run_items(pages, _movie_id).select(
        "run_id", "position", F.col("item").alias("id"),
        "source_page", iso_utc_text(F.col("run_started_at")).alias("ingestion_timestamp"),
    )


def bronze_snapshot(pages: DataFrame, more_fields: Sequence = ()) -> DataFrame:
    """Bronze rows of every usable run: typed fields, page, run stamp and date parts.

    ``more_fields`` names further keys of the movies to keep, with their types.
    """
    fields = [*MOVIE_FIELDS, *more_fields]
    items = run_items(pages).withColumns({
        "ingestion_timestamp": iso_utc_text(F.col("run_started_at")),
        "run_date": F.to_date("run_started_at"),
    })
    typed = with_typed_fields(items, "item", fields,
                              ["run_id", "position", "source_page", "ingestion_timestamp", "run_date"])
    return typed.select("run_id", "position", *[n for n, _ in fields], "source_page",
                        "ingestion_timestamp", *date_parts(F.col("run_date")))


def ingest_run_report(pages: DataFrame) -> DataFrame:
    """Pages, failed pages and records per run, with an ok/failed outcome."""
    records = F.when(F.col("status") == OK, F.coalesce(F.array_size(_results(F.col("body"))), F.lit(0))).otherwise(0)
    report = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("status") != OK, 1)).alias("error_pages"),
        F.sum(records).cast("long").alias("records"),
        F.min("fetched_at").alias("started_at"),
    )
    return report.select(
        "run_id", "pages", "error_pages", "records",
        F.when(F.col("error_pages") == 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "started_at",
    )
