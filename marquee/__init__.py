"""marquee: Bronze / Silver / Gold processing of catalogue snapshots on Spark.

A "popular movies" feed is fetched in paged runs.  Each run lands as raw
Bronze NDJSON, is cleaned into an append-only Silver history of movie
snapshots, and the history is summarised into four Gold marts (genre
performance, movie ranking, overexposed movies, genre trend) plus the
dashboard reads over them.  Every step is a DataFrame transformation, so
Catalyst plans, prunes and parallelises it.
"""

__version__ = "0.1.0"
