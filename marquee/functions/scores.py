"""Metric arithmetic shared by Silver and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee import config


def round2(x: Column) -> Column:
    """Round to two decimals, halves away from zero, as the marts publish.

    Scaling first and rounding to an integer matches SQL engines that round
    the scaled binary value; ``round(x, 2)`` rounds the decimal expansion
    instead and disagrees on values such as 1.005.
    """
    return F.round(x * 100.0, 0) / 100.0


def audience_score(vote_average: Column) -> Column:
    """The 0-10 rating as a 0-100 integer, truncated; null, NaN and values too large
    for an integer (infinities among them) give 0."""
    scaled = vote_average * 10.0
    # NaN is greater than every number here.
    return F.when(F.abs(scaled) < 9e18, scaled).otherwise(0.0).cast("long")


def recommendation_total(popularity: Column, vote_average: Column, vote_count: Column,
                         weights=(config.POPULARITY_WEIGHT, config.RATING_WEIGHT, config.VOTES_WEIGHT)) -> Column:
    """Per-movie score, unrounded; votes are divided by 100 as integers (350 gives 3)."""
    wp, wr, wv = weights
    votes = F.floor(vote_count / 100)
    return popularity * wp + vote_average * 10 * wr + votes * wv


def recommendation_score(popularity: Column, vote_average: Column, vote_count: Column,
                         weights=(config.POPULARITY_WEIGHT, config.RATING_WEIGHT, config.VOTES_WEIGHT)) -> Column:
    """``recommendation_total`` as published."""
    return round2(recommendation_total(popularity, vote_average, vote_count, weights))


def performance_score(avg_popularity: Column, avg_rating: Column, avg_votes: Column,
                      weights=(config.POPULARITY_WEIGHT, config.RATING_WEIGHT, config.VOTES_WEIGHT)) -> Column:
    """Per-genre score over unrounded means; votes are divided by 100 exactly."""
    wp, wr, wv = weights
    return round2(avg_popularity * wp + avg_rating * 10 * wr + avg_votes / 100.0 * wv)
