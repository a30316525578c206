"""Exact duplicates by merging runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import ascii_lower, keep_decided, row_key, staged, whole_text

IDENTITY = ["digest", "n_bytes", "check"]


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = ascii_lower(whole_text(docs, text_col))
    rows = docs.select(*row_key(docs, id_col, text_col), text.alias("normal"))
    return staged(
        rows.select(
            "row_id", "row_hash", F.sha2(F.col("normal").cast("binary"), 256).alias("digest"),
            F.octet_length("normal").alias("n_bytes"), F.xxhash64("normal").alias("check"),
            F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )


def merged_runs(digests: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """One row per distinct text with the row that stays and the number of copies.

    Every partition starts as a run with one entry per text.  In each round
    ``fan_in`` neighbouring runs merge into one, keeping the winning identifier
    among entries whose digest, length and second hash all agree.  Tasks share a
    run by digest, and a text with many copies reaches a merge as one entry per run.
    """
    unnumbered = F.col("row_id").isNull()
    if keep == "largest":
        best, order = F.max, F.struct(F.col("row_id"), (-F.col("row")).alias("row"))
    else:
        best, order = F.min, F.struct(unnumbered.alias("unnumbered"), F.col("row_id"), F.col("row"))
    runs = digests.groupBy("run", *IDENTITY).agg(best(order).alias("winner"), F.count("*").alias("copies"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        merged = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        runs = merged.groupBy("run", *IDENTITY).agg(best("winner").alias("winner"), F.sum("copies").alias("copies"))
        left = -(-left // fan_in)
    return runs.select(*IDENTITY, F.col("winner.row_id").alias("keep_id"), F.abs("winner.row").alias("keep_row"), "copies")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """For every row the id of the copy that stays, the copies' number and whether it is the one.

    Texts are equal if identical after lower-casing A-Z.  Null texts are empty and
    equal to each other.  Of equal texts the ``largest`` (or ``smallest``) id stays;
    null ids lose to others, and of rows repeated under one id exactly one stays.
    """
    digests = _digests(docs, id_col, text_col)
    groups = merged_runs(digests, keep)
    return digests.join(groups, IDENTITY).select(
        F.col("row_id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"), "row_hash",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, unchanged.

    Null and empty texts are one group.  Rows without an id stay only if no equal text
    has one.  An empty table stays empty.
    """
    groups = duplicate_groups(docs, id_col, text_col, keep)
    return keep_decided(docs, groups.select(F.col("doc_id").alias("row_id"), "row_hash", "kept"), id_col, text_col)
