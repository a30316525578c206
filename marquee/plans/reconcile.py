"""Does the Silver history hold what the Bronze batches should have yielded?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schemas import SILVER_FIELDS


def _content() -> Column:
    """A digest of all Silver columns: nulls equal each other, as do NaN and both zeros."""
    text = lambda name, kind: (F.col(name) + 0.0 if kind.simpleString() == "double" else F.col(name)).cast("string").alias(name)
    return F.sha2(F.to_json(F.struct(*[text(n, k) for n, k in SILVER_FIELDS]), {"ignoreNullFields": "false"}), 256)


def silver_reconciliation(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per run stamp: movies on either side, and how many are missing, unexpected or altered.

    Both sides are reduced to stamp, id and a digest of the row and counted together,
    so no whole row is shuffled, nothing is joined, and copies count once.
    """
    side = lambda rows, here: rows.select("ingestion_timestamp", "id", _content().alias("content"), F.lit(here).alias("e"), F.lit(1 - here).alias("l"))
    rows = side(expected, 1).unionByName(side(loaded, 0)).groupBy("ingestion_timestamp", "id", "content").agg(F.max("e").alias("e"), F.max("l").alias("l"))
    movies = rows.groupBy("ingestion_timestamp", "id").agg(F.max("e").alias("e"), F.max("l").alias("l"), F.max(F.col("e") * F.col("l")).alias("same"))
    return movies.groupBy("ingestion_timestamp").agg(
        F.sum("e").alias("expected_movies"), F.sum("l").alias("loaded_movies"), F.count_if(F.col("l") == 0).alias("missing"),
        F.count_if(F.col("e") == 0).alias("unexpected"), F.count_if((F.col("e") * F.col("l") == 1) & (F.col("same") == 0)).alias("altered"),
    )
