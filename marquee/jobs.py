"""Runnable jobs: each takes a session and a folder of ``<table>.parquet`` inputs.

These are the entry points a scheduler calls.  Jobs that publish write under
a fresh folder of the shared checkpoint location (see ``workspace``).  Gold
jobs describe the history as of its newest snapshot unless an ``as_of`` is
given, so a rebuild reproduces the last refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import config
from marquee.functions import dates
from marquee.functions.dates import date_parts
from marquee.functions.genres import split_genres
from marquee.functions.scores import audience_score as audience_score_of
from marquee.functions.scores import performance_score as performance_score_of
from marquee.functions.scores import recommendation_score as recommendation_score_of
from marquee.functions.scores import round2
from marquee.operators import aggregates, quality, snapshots
from marquee.operators.genres import explode_genres as explode
from marquee.plans import anomalies, breakdown, duplicates, forecast, health, history, marts, outages, reach, reconcile, refresh, serving, similar
from marquee.sources import bronze, feed, tables
from marquee.schemas import ARTWORK_FIELDS, SILVER_TABLE_COLUMNS
from marquee.workspace import checkpointed, read_table, run_folder, shared_root


def _silver(spark, d):
    return read_table(spark, d, "silver_snapshots")


def _bronze(spark, d):
    return read_table(spark, d, "bronze_movies")


def _pages(spark, d):
    return read_table(spark, d, "feed_pages")


def _lines(spark, d):
    return read_table(spark, d, "bronze_lines")


def _genres(spark, d):
    return read_table(spark, d, "genre_names")


def _keep(df: DataFrame, folder: str, name: str) -> None:
    """Write a side output of a job (quarantine, report) under its run folder."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


def _latest(spark, d, as_of=None):
    return marts.mart_inputs(_silver(spark, d), as_of)[1]


def _recent_all(spark, d, as_of=None):
    return marts.mart_inputs(_silver(spark, d), as_of)[0]


# --- Silver snapshot selection -------------------------------------------------

def recent_window(spark: SparkSession, tables_dir: str, as_of=None, days: int = config.WINDOW_DAYS) -> DataFrame:
    """Silver snapshots stamped within ``days`` before ``as_of``."""
    silver = _silver(spark, tables_dir)
    return snapshots.recent_window(silver, snapshots.resolve_as_of(silver, as_of), days)


def latest_per_key(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each recent movie's newest voted snapshot."""
    return marts.latest_snapshots(_silver(spark, tables_dir), as_of)


def explode_genres(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per genre of each recent movie's newest snapshot."""
    return marts.exploded_latest(_latest(spark, tables_dir, as_of))


def genre_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unrounded per-genre counts and means over the newest snapshots."""
    return aggregates.genre_stats(marts.exploded_latest(_latest(spark, tables_dir, as_of), mark_first=True))


def global_means(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean popularity and rating of the newest snapshots, each movie once."""
    return aggregates.global_means(_latest(spark, tables_dir, as_of))


def compare_to_global(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Newest snapshots above the mean popularity and below the mean rating."""
    paired = marts.compare_to_global_from_latest(checkpointed(_latest(spark, tables_dir, as_of)))
    return paired.select("id", "popularity", "vote_average", "avg_popularity", "avg_rating")


def genre_daily_mean(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rounded mean popularity per genre and day over all recent snapshots."""
    recent = _recent_all(spark, tables_dir, as_of)
    return aggregates.genre_daily_mean(explode(recent.select("genres", "popularity", "ingestion_timestamp")))


def first_last_by_day(spark: SparkSession, tables_dir: str, as_of=None,
                      min_days: int = config.MIN_TREND_DAYS) -> DataFrame:
    """Each genre's daily mean on its first and last day in the window."""
    return aggregates.first_last_by_day(genre_daily_mean(spark, tables_dir, as_of), min_days)


def performance_score(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weighted performance score per genre over unrounded means."""
    stats = genre_stats(spark, tables_dir, as_of)
    return stats.select("genre", performance_score_of(F.col("avg_popularity"), F.col("avg_rating"),
                                                      F.col("avg_votes")).alias("performance_score"))


# --- Per-snapshot scores ---------------------------------------------------------

def recommendation_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation score of every Silver snapshot."""
    s = _silver(spark, tables_dir)
    score = recommendation_score_of(F.col("popularity"), F.col("vote_average"), F.col("vote_count"))
    return s.select("id", "ingestion_timestamp", "year", "month", "day", score.alias("recommendation_score"))


def round_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity and rating of every snapshot rounded to two decimals."""
    s = _silver(spark, tables_dir)
    return s.select("id", "ingestion_timestamp", round2(F.col("popularity")).alias("popularity_2dp"),
                    round2(F.col("vote_average")).alias("rating_2dp"))


def split_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre text of every snapshot split into trimmed names."""
    s = _silver(spark, tables_dir)
    return s.select("id", "ingestion_timestamp", split_genres(F.col("genres")).alias("genre_list"))


# --- Gold marts and dashboard reads ---------------------------------------------

def _gold_folder(spark: SparkSession) -> str:
    """Where all publishes of the marts go, so that each replaces the one before last."""
    return f"{shared_root(spark)}/marquee/gold"


def _published(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    """Replace the mart's table whole and serve it."""
    return tables.publish_table(mart, name, f"{_gold_folder(spark)}/{name}")


def genre_performance(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Which genres perform best, published as the ``genre_performance`` table."""
    return _published(spark, marts.genre_performance(_silver(spark, tables_dir), as_of), "genre_performance")


def movie_ranking(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every recent movie's newest snapshot with its score, published as ``movie_ranking``."""
    return _published(spark, marts.movie_ranking(_silver(spark, tables_dir), as_of), "movie_ranking")


def overexposed_movies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Popular but below-average-rated movies, published as ``overexposed_movies``."""
    return _published(spark, marts.overexposed_movies(_silver(spark, tables_dir), as_of), "overexposed_movies")


def genre_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each genre's popularity change over the window, published as ``genre_trend``."""
    return _published(spark, marts.genre_trend(_silver(spark, tables_dir), as_of), "genre_trend")


def movie_daily_change(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per recent movie and day, its last snapshot and the change since its previous day."""
    return marts.movie_daily_change(_silver(spark, tables_dir), as_of)


def genre_performance_sorted(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return serving.sorted_by(marts.genre_performance(_silver(spark, tables_dir), as_of), "performance_score", "genre")


def movie_ranking_sorted(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return serving.sorted_by(marts.movie_ranking(_silver(spark, tables_dir), as_of), "recommendation_score", "id")


def overexposed_sorted(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return serving.sorted_by(marts.overexposed_movies(_silver(spark, tables_dir), as_of), "popularity", "id")


def genre_trend_sorted(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return serving.sorted_by(marts.genre_trend(_silver(spark, tables_dir), as_of), "popularity_change", "genre")


def top_movies(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The k recent movies with the highest recommendation scores."""
    return serving.top_k(marts.movie_ranking(_silver(spark, tables_dir), as_of), k)


def dashboard_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Five headline figures over one ``as_of``."""
    built = marts.all_marts(_silver(spark, tables_dir), as_of)
    return serving.dashboard_kpis(built["movie_ranking"], built["genre_performance"], built["overexposed_movies"])


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A few Silver rows, to check that the history loads."""
    return serving.preview(_silver(spark, tables_dir), n)


def approx_genre_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct movies per genre over the whole voted history."""
    voted = quality.min_votes_filter(_silver(spark, tables_dir))
    return aggregates.approx_genre_reach(explode(voted.select("id", "genres")))


def genre_performance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre mart as of the end of every day with snapshots, written by day."""
    history = refresh.genre_performance_history(_silver(spark, tables_dir))
    path = run_folder(spark, "genre_performance_history")
    refresh.write_daily_history(history, path)
    return spark.read.parquet(path).select("as_of_date", "genre", "movie_count", "avg_popularity", "performance_score")


def silver_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Silver partition: rows, copies, missing values and lateness."""
    return health.silver_quality_report(_silver(spark, tables_dir))


def genre_trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre trend mart as of the end of every day with snapshots, written by day."""
    history = refresh.genre_trend_history(_silver(spark, tables_dir))
    path = run_folder(spark, "genre_trend_history")
    refresh.write_daily_history(history, path)
    return spark.read.parquet(path).select("as_of_date", "genre", "first_popularity", "last_popularity",
                                           "popularity_change", "days_observed")


def popularity_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots to look at before they sway the marts: popularity far off the movie's last 30 days."""
    return anomalies.popularity_anomalies(_silver(spark, tables_dir))


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best titles to show beside every movie of the catalogue."""
    return similar.similar_movies(_silver(spark, tables_dir), k)


def catalogue_breakdown(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The recent catalogue by genre, language and release year, with all subtotals."""
    return breakdown.catalogue_breakdown(_silver(spark, tables_dir), as_of)


def duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films listed under two ids: nearly equal titles of one release year."""
    return duplicates.duplicate_movies(_silver(spark, tables_dir))


def genre_reach_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movies each genre reached in every 30 days, from stored daily summaries."""
    path = run_folder(spark, "daily_reach")
    reach.store_daily_reach(_silver(spark, tables_dir), path)
    return reach.reach_trend(spark.read.parquet(path))


def popularity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's popularity over the last 30 days as forecast from what was known before."""
    return forecast.popularity_forecast(_silver(spark, tables_dir))


def movie_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every movie's title, genres and other descriptive data."""
    return history.movie_history(quality.silver_movies(_bronze(spark, tables_dir), _genres(spark, tables_dir), keep=("batch_id",)))


def silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, unexpected and altered snapshots per run, against what Bronze should have yielded."""
    return reconcile.silver_reconciliation(quality.silver_movies(_bronze(spark, tables_dir), _genres(spark, tables_dir)), _silver(spark, tables_dir))


def missed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of every feed: scheduled fetches that left no file."""
    return outages.missed_fetches(read_table(spark, tables_dir, "bronze_arrivals"))


# --- Bronze rows to Silver -----------------------------------------------------

def decode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = quality.with_genres(_bronze(spark, tables_dir), _genres(spark, tables_dir))
    return b.select("batch_id", "position", "genres")


def parse_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return b.select("batch_id", "position", dates.parse_release_date(F.col("release_date")).alias("release_date"))


def parse_ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    ts = dates.parse_ingestion_time(F.col("ingestion_timestamp"))
    return b.select("batch_id", "position", ts.alias("ingestion_timestamp"), F.to_date(ts).alias("ingestion_date"))


def date_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return b.select("batch_id", "position", *date_parts(F.to_date(dates.parse_ingestion_time(F.col("ingestion_timestamp")))))


def audience_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return b.select("batch_id", "position", audience_score_of(F.col("vote_average")).alias("audience_score"))


def min_votes_filter(spark: SparkSession, tables_dir: str, min_votes: int = config.MIN_VOTES) -> DataFrame:
    return quality.min_votes_filter(_bronze(spark, tables_dir), min_votes).select("batch_id", "position", "id", "vote_count")


def required_fields_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.required_fields_filter(_bronze(spark, tables_dir)).select("batch_id", "position", "id", "title")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = quality.dedup_keep_first(_bronze(spark, tables_dir).select("batch_id", "position", "id", "title", "vote_count", "popularity"))
    return kept.select("batch_id", "id", "position", "vote_count", "popularity")


def silver_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows cleaned into Silver snapshots, one per movie per batch, appended
    by date (a batch with no surviving row writes nothing) and served from what
    was written; records kept per batch are reported."""
    bronze_rows = _bronze(spark, tables_dir)
    folder = run_folder(spark, "silver_movies")
    tables.append_silver(quality.silver_movies(bronze_rows, _genres(spark, tables_dir)), f"{folder}/silver")
    _keep(quality.run_counts(bronze_rows), folder, "kept_per_batch")
    return tables.read_silver(spark, f"{folder}/silver")


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that do not reach Silver, with the first rule each broke,
    written to a quarantine table."""
    rejects = quality.silver_rejects(_bronze(spark, tables_dir))
    path = run_folder(spark, "silver_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def silver_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze batch: records, kept rows and rejects by the first rule broken."""
    return quality.reject_summary(_bronze(spark, tables_dir))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.run_counts(_bronze(spark, tables_dir))


# --- Silver table management ------------------------------------------------------

def append_batches(spark: SparkSession, tables_dir: str, silver_path: str, table: str) -> DataFrame:
    """Cleans the pending Bronze batches, appends them to the Silver history at
    ``silver_path`` (its files stay as they are) and registers what the table lacks."""
    known = spark.catalog.tableExists(table)
    tables.append_silver(quality.silver_movies(_bronze(spark, tables_dir), _genres(spark, tables_dir)), silver_path, table)
    grown = spark.table(table) if known else tables.register_silver(spark, table, silver_path)
    return grown.select(*SILVER_TABLE_COLUMNS)


def append_runs_with_artwork(spark: SparkSession, tables_dir: str, silver_path: str, table: str) -> DataFrame:
    """Appends the feed's runs with their artwork fields to a registered Silver table
    that may lack these columns: the table gains them, its files stay as they are."""
    bronze_path = f"{run_folder(spark, 'runs_with_artwork')}/bronze"
    rows = refresh.feed_to_silver(spark, _pages(spark, tables_dir), bronze_path, _genres(spark, tables_dir), more_fields=ARTWORK_FIELDS)
    tables.append_silver(rows.drop("run_id"), silver_path, table)
    grown = spark.table(table)
    return grown.select(*SILVER_TABLE_COLUMNS, *[name for name, _ in ARTWORK_FIELDS])


def rebuild_days(spark: SparkSession, tables_dir: str, table: str, from_date: str = "2026-03-01", to_date: str = "2026-03-31") -> DataFrame:
    """Cleans the Bronze batches of a range of days again, after a change of rules or of
    the dictionary, and puts the result in the place of those days in the Silver table.
    A day that Bronze no longer holds keeps its rows."""
    rebuilt = quality.silver_movies(_bronze(spark, tables_dir), _genres(spark, tables_dir))
    tables.replace_days(spark, table, rebuilt.where(F.col("ingestion_date").between(from_date, to_date)))
    return spark.table(table).select(*SILVER_TABLE_COLUMNS)


def refresh_lake(spark: SparkSession, tables_dir: str, silver_path: str, gold_path: str, as_of=None) -> DataFrame:
    """Pending Bronze batches into the Silver history at ``silver_path``, then the marts
    republished (as of the newest snapshot of the grown history unless ``as_of`` is given)."""
    return refresh.end_to_end(spark, _bronze(spark, tables_dir), silver_path, gold_path, _genres(spark, tables_dir), as_of)


# --- Feed pages and Bronze files -----------------------------------------------------

def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of fully successful runs; failed runs are reported, none of their pages kept."""
    pages = _pages(spark, tables_dir)
    _keep(feed.failed_runs(pages), run_folder(spark, "paged_source"), "failed_runs")
    return feed.paged_source(pages)


def feed_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys the feed's movies hold, with which types, and when each was seen."""
    return health.feed_schema_report(_pages(spark, tables_dir))


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.flatten_pages(_pages(spark, tables_dir))


def project_source_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.project_source_fields(_pages(spark, tables_dir))


def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.stamp_ingestion(_pages(spark, tables_dir))


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_run_report(_pages(spark, tables_dir))


def bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of every usable run, written as dated NDJSON and served from
    what was written."""
    folder = run_folder(spark, "bronze_snapshot")
    pages = _pages(spark, tables_dir)
    bronze.write_bronze(feed.bronze_snapshot(pages).drop("year", "month", "day"), f"{folder}/bronze")
    _keep(feed.ingest_run_report(pages), folder, "run_report")
    return bronze.read_bronze_json(spark, f"{folder}/bronze", bronze.run_bronze_schema())


def bronze_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows written as dated NDJSON, then read back."""
    folder = run_folder(spark, "bronze_write")
    rejected = bronze.write_bronze(_bronze(spark, tables_dir), f"{folder}/bronze")
    _keep(rejected, folder, "rejected_rows")
    return bronze.read_bronze_json(spark, f"{folder}/bronze")


def bronze_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of files without a malformed line; rejected files are quarantined
    with their first bad line."""
    lines = _lines(spark, tables_dir)
    outcomes = checkpointed(bronze.file_outcomes(bronze.classify_lines(lines)))
    _keep(outcomes.where(F.col("first_bad_line").isNotNull()), run_folder(spark, "bronze_read"), "quarantine")
    return bronze.bronze_read(lines, outcomes)


def bronze_read_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every well-formed line; malformed lines are quarantined with their text."""
    lines = _lines(spark, tables_dir)
    _keep(bronze.malformed_lines(lines), run_folder(spark, "bronze_read_tolerant"), "quarantine")
    return bronze.bronze_read_tolerant(lines)


def bronze_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.validation_report(_lines(spark, tables_dir))


def bronze_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze data file: the first bad line that got it rejected, or the rows the gate took."""
    return health.quarantine_report(_lines(spark, tables_dir))


def keep_known_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.known_and_dropped(_lines(spark, tables_dir))


def bronze_file_filter(spark: SparkSession, tables_dir: str, prefix: str = config.BRONZE_PREFIX) -> DataFrame:
    return bronze.arrived_files(read_table(spark, tables_dir, "bronze_arrivals"), prefix)


def silver_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze data files refined into Silver, appended by date and served from
    what was written."""
    lines = _lines(spark, tables_dir)
    outcomes = refresh.data_file_outcomes(lines)
    rows = refresh.silver_from_files(lines, _genres(spark, tables_dir), outcomes=outcomes)
    folder = run_folder(spark, "silver_from_files")
    rows.write.mode("append").partitionBy("year", "month", "day").parquet(f"{folder}/silver")
    _keep(outcomes.where(F.col("first_bad_line").isNotNull()), folder, "quarantine")
    return tables.read_silver(spark, f"{folder}/silver", tables.SILVER_WITH_SOURCE_SCHEMA).select(
        *SILVER_TABLE_COLUMNS, "source_file")


def feed_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed pages landed as Bronze and cleaned into Silver, one batch per run."""
    folder = run_folder(spark, "feed_to_silver")
    rows = refresh.feed_to_silver(spark, _pages(spark, tables_dir), f"{folder}/bronze", _genres(spark, tables_dir))
    rows.write.partitionBy("year", "month", "day").parquet(f"{folder}/silver")
    return spark.read.schema(rows.schema).parquet(f"{folder}/silver").select(*rows.columns)


# --- Publishing --------------------------------------------------------------------

def gold_refresh(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rebuild and replace the four marts; one row per mart with its size."""
    return refresh.publish_marts(spark, _silver(spark, tables_dir), _gold_folder(spark), as_of)


def gold_publish(spark: SparkSession, tables_dir: str, as_of_1=None, as_of_2=None) -> DataFrame:
    """Publish the ranking mart for one instant, then for another, to one table;
    returns the table after the second publish."""
    silver = _silver(spark, tables_dir)
    second = snapshots.resolve_as_of(silver, as_of_2)
    first = snapshots.to_instant(as_of_1) if as_of_1 is not None else second - dt.timedelta(days=45)
    path = f"{run_folder(spark, 'gold_publish')}/movie_ranking"
    tables.publish_table(marts.movie_ranking(silver, first), "marquee_movie_ranking", path)
    return tables.publish_table(marts.movie_ranking(silver, second), "marquee_movie_ranking", path)
