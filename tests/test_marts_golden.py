"""The four marts and the KPIs on a hand-built history with known answers.

Window: as_of 2026-05-08 12:00, so the cutoff is 2026-04-08 12:00 inclusive.
"""

import datetime as dt

import pytest

from marquee.plans import marts, serving

AS_OF = dt.datetime(2026, 5, 8, 12, 0, 0)
COLUMNS = "id bigint, genres string, popularity double, vote_average double, vote_count bigint, ingestion_timestamp timestamp_ntz"
ROWS = [
    (1, "Action, Adventure", 100.0, 8.0, 1000, dt.datetime(2026, 5, 1, 12)),   # superseded, still in the trend
    (1, "Action, Adventure", 150.0, 8.0, 1250, dt.datetime(2026, 5, 4, 12)),   # newest, two genres
    (2, "Action", 300.0, 5.0, 199, dt.datetime(2026, 5, 4, 12)),               # overexposed, 199 // 100 = 1
    (2, "Action", 900.0, 5.0, 99, dt.datetime(2026, 5, 7, 12)),                # too few votes: never the newest
    (3, "Drama", 60.0, 7.0, 100, dt.datetime(2026, 4, 8, 12)),                 # exactly on both bounds
    (3, "Drama", 40.0, 7.0, 150, dt.datetime(2026, 5, 4, 12)),                 # falling trend
    (4, "Drama", 999.0, 1.0, 500, dt.datetime(2026, 4, 8, 11, 59, 59)),        # one second too old
    (5, "", 10.0, 6.0, 100, dt.datetime(2026, 5, 4, 12)),                      # empty genre name
    (6, "Unknown, Unknown", 20.0, 6.0, 200, dt.datetime(2026, 5, 4, 12)),      # counts twice in means
    (7, "Unknown", 50.0, 9.0, 500, dt.datetime(2026, 5, 4, 12)),
]


@pytest.fixture(scope="module")
def silver(spark):
    extra = ", title string, release_date timestamp_ntz, original_language string"
    rows = [r + (f"Movie {r[0]}", None, "en") for r in ROWS]
    return spark.createDataFrame(rows, COLUMNS + extra)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_genre_performance(silver):
    got = by_key(marts.genre_performance(silver, AS_OF), "genre")
    assert set(got) == {"Action", "Adventure", "Drama", "Unknown", ""}
    assert got["Action"] == dict(genre="Action", movie_count=2, avg_popularity=225.0, max_popularity=300.0,
                                 avg_rating=6.5, avg_votes=724.5, performance_score=117.45)
    assert got["Adventure"]["performance_score"] == 94.5
    assert got["Drama"]["performance_score"] == 44.3 and got["Drama"]["movie_count"] == 1
    assert got["Unknown"]["movie_count"] == 2 and got["Unknown"]["avg_popularity"] == 30.0
    assert got["Unknown"]["performance_score"] == 40.6
    assert got[""]["performance_score"] == 28.2


def test_movie_ranking(silver):
    got = {k: v["recommendation_score"] for k, v in by_key(marts.movie_ranking(silver, AS_OF), "id").items()}
    assert got == {2: 140.2, 1: 94.4, 7: 57.0, 3: 44.2, 6: 32.4, 5: 28.2}


def test_overexposed(silver):
    assert [r["id"] for r in marts.overexposed_movies(silver, AS_OF).collect()] == [2]


def test_genre_trend(silver):
    got = by_key(marts.genre_trend(silver, AS_OF), "genre")
    assert set(got) == {"Action", "Adventure", "Drama"}
    assert (got["Action"]["first_popularity"], got["Action"]["last_popularity"], got["Action"]["popularity_change"]) == (100.0, 225.0, 125.0)
    assert got["Adventure"]["popularity_change"] == 50.0
    assert got["Drama"]["popularity_change"] == -20.0 and got["Drama"]["days_observed"] == 2


def test_kpis(silver):
    built = marts.all_marts(silver, AS_OF)
    row = serving.dashboard_kpis(built["movie_ranking"], built["genre_performance"], built["overexposed_movies"]).first()
    assert row["total_movies"] == 6 and row["total_genres"] == 5 and row["total_overexposed"] == 1
    assert row["avg_rating"] == pytest.approx(41 / 6) and row["avg_popularity"] == pytest.approx(95.0)


def test_sorted_reads_number_rows_in_order(silver):
    ranked = serving.sorted_by(marts.movie_ranking(silver, AS_OF), "recommendation_score", "id").collect()
    assert [r["id"] for r in ranked] == [2, 1, 7, 3, 6, 5]
    assert [r["position"] for r in ranked] == [1, 2, 3, 4, 5, 6]
    top = serving.top_k(marts.movie_ranking(silver, AS_OF), 3).collect()
    assert [(r["position"], r["id"]) for r in top] == [(1, 2), (2, 1), (3, 7)]


def test_result_does_not_depend_on_partitioning(silver):
    one = marts.genre_performance(silver.coalesce(1), AS_OF).orderBy("genre").collect()
    many = marts.genre_performance(silver.repartition(7, "genres"), AS_OF).orderBy("genre").collect()
    assert one == many


def test_window_bound_ignores_session_time_zone(spark, silver):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        ids = sorted(r["id"] for r in marts.movie_ranking(silver, AS_OF).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ids == [1, 2, 3, 5, 6, 7]


def test_numbering_matches_a_plain_sort_across_partitions(spark):
    import random
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1.5, 2.0, 2.5, 3.0, rng.random()])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, score double").repartition(13)
    got = [(r["position"], r["id"]) for r in serving.sorted_by(df, "score", "id").collect()]
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(ordered)]
