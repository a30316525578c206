"""Bronze to Silver: typing, the quality gate and keep-first deduplication.

A Bronze batch is one file (one fetch run) and ``position`` is a row's place
in it.  The gate runs before deduplication, so an earlier copy that fails the
gate never hides a later one that passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.dates import date_parts, parse_ingestion_time, parse_release_date
from marquee.functions.genres import decode_with_map
from marquee.functions.scores import audience_score
from marquee.schemas import SILVER_COLUMNS


def genre_lookup(genre_names: DataFrame | None) -> Column:
    """The feed's genre dictionary (a few dozen fixed entries) as a literal map column."""
    pairs = config.DEFAULT_GENRES
    if genre_names is not None:
        pairs = [tuple(r) for r in genre_names.select("genre_id", "name").where("genre_id is not null").collect()]
    if not pairs:
        return F.create_map().cast("map<int,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(int(k)) for k, _ in pairs]).cast("array<int>"),
        F.array(*[F.lit(v) for _, v in pairs]),
    )


def with_genres(df: DataFrame, genre_names: DataFrame | None = None, ids_col: str = "genre_ids",
                out_col: str = "genres") -> DataFrame:
    """Add the decoded genre text of every row's genre id list."""
    return df.withColumn(out_col, decode_with_map(F.col(ids_col), genre_lookup(genre_names)))


def passes_gate(min_votes: int = config.MIN_VOTES) -> Column:
    """Enough votes (a null count fails) and both an id and a title."""
    return F.coalesce(
        (F.col("vote_count") >= min_votes) & F.col("id").isNotNull() & F.col("title").isNotNull(), F.lit(False)
    )


def min_votes_filter(df: DataFrame, min_votes: int = config.MIN_VOTES) -> DataFrame:
    return df.where(F.col("vote_count") >= min_votes)


def required_fields_filter(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull() & F.col("title").isNotNull())


def dedup_keep_first(df: DataFrame, min_votes: int = config.MIN_VOTES, batch_col: str = "batch_id",
                     order_col: str = "position") -> DataFrame:
    """Gate, then keep per (batch, id) the row with the smallest position.

    ``row_number() == 1`` lets Spark cut each (batch, id) group to one row
    before the shuffle, so an id repeated on many pages costs one row per task.
    """
    first = Window.partitionBy(batch_col, "id").orderBy(F.col(order_col).asc())
    return (
        df.where(passes_gate(min_votes))
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def typed_bronze(df: DataFrame, genre_names: DataFrame | None = None) -> DataFrame:
    """Bronze text typed as Silver: genre names, timestamps, date and audience score."""
    stamp = parse_ingestion_time(F.col("ingestion_timestamp"))
    return with_genres(df, genre_names).withColumns(
        {
            "release_date": parse_release_date(F.col("release_date")),
            "ingestion_timestamp": stamp,
            "ingestion_date": F.to_date(stamp),
            "audience_score": audience_score(F.col("vote_average")),
        }
    )


def silver_movies(bronze: DataFrame, genre_names: DataFrame | None = None, min_votes: int = config.MIN_VOTES,
                  batch_col: str = "batch_id", order_col: str = "position", keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean Bronze rows into Silver snapshots, one per movie per batch.

    Returns the 15 Silver columns, ``year``/``month``/``day`` of the ingestion
    date and any ``keep`` columns (such as the batch id).
    """
    kept = typed_bronze(dedup_keep_first(bronze, min_votes, batch_col, order_col), genre_names)
    return kept.select(*keep, *SILVER_COLUMNS, *date_parts(F.col("ingestion_date")))


def silver_rejects(bronze: DataFrame, min_votes: int = config.MIN_VOTES, batch_col: str = "batch_id",
                   order_col: str = "position") -> DataFrame:
    """Every Bronze row that does not reach Silver, with the first rule it broke.

    The first passing position of each (batch, id) is a partial aggregate
    joined back to the rows, so a heavily repeated id is folded map-side and
    a skewed join partition can be split by AQE.
    """
    rows = bronze.select(batch_col, order_col, "id", "vote_count", "title").withColumn("_pass", passes_gate(min_votes))
    firsts = rows.where("_pass").groupBy(batch_col, "id").agg(F.min(order_col).alias("_first"))
    joined = rows.join(firsts, [batch_col, "id"], "left")
    reason = (
        F.when(~F.coalesce(F.col("vote_count") >= min_votes, F.lit(False)), F.lit("low_votes"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("title").isNull(), F.lit("missing_title"))
        .when(F.col(order_col) != F.col("_first"), F.lit("duplicate"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(batch_col, order_col, "id", "reason")


REJECT_REASONS = ["low_votes", "missing_id", "missing_title", "duplicate"]


def reject_summary(bronze: DataFrame, min_votes: int = config.MIN_VOTES, batch_col: str = "batch_id",
                   order_col: str = "position") -> DataFrame:
    """Per batch: records, rows kept and rows rejected under each rule.

    Built from the per-row reasons (a partial aggregate joined back), then one
    aggregate per batch; batches whose rows all pass still get a row.
    """
    reasons = silver_rejects(bronze, min_votes, batch_col, order_col)
    per_reason = reasons.groupBy(batch_col).agg(
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS])
    totals = bronze.groupBy(batch_col).agg(F.count(F.lit(1)).alias("records"))
    joined = totals.join(per_reason, batch_col, "left")
    rejected = sum(F.coalesce(F.col(r), F.lit(0)) for r in REJECT_REASONS)
    return joined.select(
        batch_col, "records", (F.col("records") - rejected).alias("kept"),
        *[F.coalesce(F.col(r), F.lit(0)).alias(r) for r in REJECT_REASONS],
    )


def run_counts(bronze: DataFrame, min_votes: int = config.MIN_VOTES, batch_col: str = "batch_id") -> DataFrame:
    """Pages, records and kept records per batch.

    Keep-first leaves exactly one row per distinct passing id of a batch, so
    ``kept`` is a distinct count and needs no window.
    """
    return bronze.groupBy(batch_col).agg(
        F.count_distinct("source_page").alias("pages"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(passes_gate(min_votes), F.col("id"))).alias("kept"),
    )
