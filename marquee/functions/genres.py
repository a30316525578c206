"""Genre decoding (ids to names) and splitting of Silver's genre text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee import config


def decode_with_map(genre_ids: Column, names: Column, unknown: str = config.UNKNOWN_GENRE,
                    separator: str = config.GENRE_SEPARATOR) -> Column:
    """Join the name of every id, in list order and with repeats; an id missing
    from ``names`` (a map column) or null is ``unknown``, a null list is ``unknown``
    and an empty list is the empty string."""
    decoded = F.transform(genre_ids, lambda g: F.coalesce(F.try_element_at(names, g), F.lit(unknown)))
    return F.coalesce(F.array_join(decoded, separator), F.lit(unknown))


def split_genres(genres: Column) -> Column:
    """Silver's genre text split at every comma, each piece trimmed of spaces."""
    return F.transform(F.split(genres, ",", -1), lambda g: F.trim(g))
