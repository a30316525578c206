"""One row per genre named in a snapshot's genre text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import split_genres


def explode_genres(df: DataFrame, genres_col: str = "genres", out_col: str = "genre",
                   mark_first: bool = False) -> DataFrame:
    """A row per genre piece: ``''`` gives one empty genre, repeats give repeated
    rows and a null text gives none.

    With ``mark_first``, ``first_in_row`` is true on the first piece of each
    distinct name in a row, so rows unique per movie count movies per genre
    with a plain sum instead of a distinct count.
    """
    if not mark_first:
        return df.withColumn(out_col, F.explode(split_genres(F.col(genres_col))))
    pieces = df.withColumn("_pieces", split_genres(F.col(genres_col)))
    exploded = pieces.select("*", F.posexplode("_pieces").alias("_pos", out_col))
    first = F.array_position(F.col("_pieces"), F.col(out_col)) == F.col("_pos") + 1
    return exploded.withColumn("first_in_row", first).drop("_pieces", "_pos")
