"""Bronze rows to Silver: gate, keep-first, rejects and per-batch counts."""

import pytest

from marquee.operators import quality
from marquee.schemas import BRONZE_BATCH_SCHEMA


def bronze(spark, rows):
    base = dict(batch_id="b1", position=0, id=1, title="t", original_title="t", release_date="2026-01-15",
                original_language="en", genre_ids=[28], popularity=10.0, vote_average=7.0, vote_count=500,
                adult=False, overview="o", source_page=1, ingestion_timestamp="2026-05-01T12:00:00+00:00")
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in BRONZE_BATCH_SCHEMA.fields) for r in full], BRONZE_BATCH_SCHEMA)


def test_rows_are_typed_and_gated(spark):
    df = bronze(spark, [
        dict(position=0, id=7001, title="Harbour Lights", genre_ids=[99, 10402, 99], vote_average=6.45, vote_count=100,
             ingestion_timestamp="2026-02-28T22:10:00-04:00"),
        dict(position=1, id=7002, title="", genre_ids=[5], vote_average=float("inf"), vote_count=101),
        dict(position=2, id=7003, title="Dust", vote_count=99),
        dict(position=3, id=7004, title="Nine Bells", genre_ids=[], vote_average=None, vote_count=4000),
    ])
    rows = {r["id"]: (r["genres"], r["audience_score"], r["year"], r["month"], r["day"]) for r in quality.silver_movies(df).collect()}
    assert rows == {
        7001: ("Documentary, Music, Documentary", 64, "2026", "03", "01"),
        7002: ("Unknown", 0, "2026", "05", "01"),
        7004: ("", 0, "2026", "05", "01"),
    }


def test_gate_before_keep_first(spark):
    df = bronze(spark, [
        dict(position=0, id=100, vote_count=50),       # fails the gate
        dict(position=1, id=100, vote_count=600),      # so this one is kept
        dict(position=2, id=200, vote_count=500),
        dict(position=3, id=200, vote_count=600),      # later copy: duplicate
        dict(position=4, id=None),
        dict(position=5, id=300, title=None),
        dict(position=6, id=400, title="", vote_count=None),
        dict(position=7, id=500, title="   ", vote_count=100),
        dict(batch_id="b2", position=0, id=200, vote_count=700),  # other batch: kept too
    ])
    kept = {(r["batch_id"], r["id"]): r["position"] for r in quality.dedup_keep_first(df).collect()}
    assert kept == {("b1", 100): 1, ("b1", 200): 2, ("b1", 500): 7, ("b2", 200): 0}
    reasons = {(r["batch_id"], r["position"]): r["reason"] for r in quality.silver_rejects(df).collect()}
    assert reasons == {("b1", 0): "low_votes", ("b1", 3): "duplicate", ("b1", 4): "missing_id",
                       ("b1", 5): "missing_title", ("b1", 6): "low_votes"}
    counts = {r["batch_id"]: (r["pages"], r["records"], r["kept"]) for r in quality.run_counts(df).collect()}
    assert counts == {"b1": (1, 8, 3), "b2": (1, 1, 1)}


def test_batch_with_no_survivor_still_counted(spark):
    df = bronze(spark, [dict(position=0, vote_count=10), dict(position=1, vote_count=20)])
    assert quality.silver_movies(df).count() == 0
    assert [tuple(r) for r in quality.run_counts(df).collect()] == [("b1", 1, 2, 0)]


def test_dictionary_table(spark):
    df = bronze(spark, [dict(position=0, genre_ids=[28, 99999, 28]), dict(position=1, genre_ids=None),
                        dict(position=2, genre_ids=[])])
    names = spark.createDataFrame([(28, "Heist"), (None, "Nothing")], "genre_id int, name string")
    got = {r["position"]: r["genres"] for r in quality.with_genres(df, names).collect()}
    assert got == {0: "Heist, Unknown, Heist", 1: "Unknown", 2: ""}


@pytest.mark.parametrize("stamp,day", [("2026-05-01T23:30:00-06:00", "02"), ("bad", None)])
def test_partition_follows_utc_date(spark, stamp, day):
    df = bronze(spark, [dict(ingestion_timestamp=stamp)])
    rows = quality.silver_movies(df).collect()
    if day is None:
        assert rows[0]["year"] is None and rows[0]["ingestion_timestamp"] is None
    else:
        assert rows[0]["day"] == day
