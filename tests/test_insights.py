"""Reports on the history that no single statement covers, against plain versions of them."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import history, outages, reach, similar
from marquee.plans.duplicates import duplicate_movies
from marquee.plans.forecast import popularity_forecast
from marquee.workspace import run_folder

from tests.test_tables import silver_rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_duplicates(rows):
    by_year, best = defaultdict(set), {}
    for i, title, released in rows:
        plain = re.sub(r"[ \t-\r]+", " ", title.lower()).strip(" ")
        if released and plain:
            by_year[released.year].add((i, plain))
    for movies in by_year.values():
        for i, a in movies:
            for j, b in movies:
                if i < j and abs(len(a) - len(b)) <= max(len(a), len(b)) // 5 and (d := distance(a, b)) <= max(len(a), len(b)) // 5:
                    best[i, j] = min(best.get((i, j), d), d)
    return best


def test_duplicates_of_all_lengths_are_found(spark):
    # Made-up titles, each with up to one changed, missing or added character in five.
    import random
    rng, rows = random.Random(4), []
    for n in range(1, 60):
        title = "".join(rng.choice("abcde é") for _ in range(n)).strip() or "x"
        for _ in range(4):
            changed = list(title)
            for _ in range(rng.randint(0, n // 5 + 1)):
                at = rng.randrange(len(changed)) if changed else 0
                changed[at : at + rng.randint(0, 1)] = rng.choice([[], ["z"]])
            rows.append((len(rows), "".join(changed).upper() + " \t" * (n % 2), dt.datetime(2000 + n % 7, 5, 1)))
    rows += [(5, "other title", dt.datetime(2000, 1, 1)), (900, "Other  Title", dt.datetime(2000, 9, 9)), (901, " ", dt.datetime(2000, 1, 1)), (902, "other title", None)]
    found = duplicate_movies(spark.createDataFrame(rows, "id long, title string, release_date timestamp_ntz")).collect()
    assert {(r.id, r.other_id): r.distance for r in found} == plain_duplicates(rows)
    named = {(i, title) for i, title, _ in rows}
    assert all((r.id, r.title) in named and (r.other_id, r.other_title) in named for r in found)


def test_pieces_of_titles_are_never_broadcast(spark):
    rows = [(i, f"the long title {i}", dt.datetime(2000, 1, 1)) for i in range(20)]
    found = duplicate_movies(spark.createDataFrame(rows, "id long, title string, release_date timestamp_ntz"))
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"SortMergeJoin.*\[year#\d+, piece#\d+\]", plan)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicates_of_the_catalogue(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables}/silver_snapshots.parquet").select("id", "title", "release_date").distinct().collect()
    assert {(r.id, r.other_id): r.distance for r in jobs.duplicate_movies(spark, tables).collect()} == plain_duplicates(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_of_thirty_days(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    seen, days = defaultdict(list), set()
    for r in spark.read.parquet(f"{tables}/silver_snapshots.parquet").where("vote_count >= 100 and ingestion_timestamp is not null").collect():
        day = r.ingestion_timestamp.date()
        days.add(day)
        for genre in {g.strip(" ") for g in r.genres.split(",")}:
            seen[genre].append((day, r.id))
    found = {(r.as_of_date, r.genre): (r.approx_movies, r.snapshots) for r in jobs.genre_reach_trend(spark, tables).collect()}
    want = {}
    for day in days:
        for genre, rows in seen.items():
            if ids := [i for d, i in rows if 0 <= (day - d).days < 30]:
                want[day, genre] = len(set(ids)), len(ids)
    assert found.keys() == want.keys()
    for key, (movies, snapshots) in want.items():
        assert found[key][1] == snapshots and abs(found[key][0] - movies) <= (0.05 * movies if movies >= 100 else 0)


def test_reach_of_many_movies_between_days(spark):
    path = run_folder(spark, "test-reach")
    rows = spark.range(40_000).select(
        (F.col("id") % 25_000).alias("id"), F.lit("Action, Action").alias("genres"), F.lit(100).alias("vote_count"),
        F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(cast(id % 9 as int))").alias("ingestion_timestamp"))
    reach.store_daily_reach(rows, path)
    reach.store_daily_reach(rows, path)  # written again, not added
    got = reach.reach_between(spark.read.parquet(path), "2026-01-01", "2026-01-09").first()
    assert got.snapshots == 40_000 and abs(got.approx_movies - 25_000) < 1250
    assert reach.reach_between(spark.read.parquet(path), "2026-02-01", "2026-02-09").count() == 0


def test_forecasts_beat_repeating_the_last_value(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    silver = spark.read.parquet(f"{tables}/silver_snapshots.parquet")
    found = popularity_forecast(silver).collect()
    cutoff = max(r.ingestion_timestamp for r in found) - dt.timedelta(days=30)
    last = {}
    for r in silver.where("popularity > 0").orderBy("ingestion_timestamp", "popularity").collect():
        if r.ingestion_timestamp and r.ingestion_timestamp < cutoff and math.isfinite(r.popularity):
            last[r.id] = r.popularity
    error = lambda guess: sum(abs(math.log(guess(r)) - math.log(r.popularity)) for r in found) / len(found)
    assert len(found) > 1000 and error(lambda r: r.forecast) <= 0.7 * error(lambda r: last[r.id])


def test_later_popularity_changes_no_forecast(spark):
    start = dt.datetime(2026, 1, 1)
    rows = lambda later: [dict(id=1, popularity=float(2**d), ingestion_timestamp=start + dt.timedelta(days=d)) for d in range(6)] + [
        dict(id=1, popularity=later, ingestion_timestamp=start + dt.timedelta(days=d)) for d in (30, 40)]
    forecasts = [[r.forecast for r in popularity_forecast(silver_rows(spark, rows(later))).orderBy("ingestion_timestamp").collect()] for later in (1.0, 1e9)]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 2 and all(0 < f < math.inf for f in forecasts[0])


def test_snapshots_read_with_the_title_valid_then(spark):
    at = lambda d: dt.datetime(2026, 5, d)
    rows = silver_rows(spark, [dict(title=t, ingestion_timestamp=at(d)) for d, t in [(1, "A"), (3, "A"), (5, "B"), (7, "A")]]).withColumn("batch_id", F.lit("x"))
    periods = history.movie_history(rows)
    assert sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.title, r.snapshots) for r in periods.collect()) == [(1, 5, "A", 2), (5, 7, "B", 1), (7, None, "A", 1)]
    then = history.described_then(spark.createDataFrame([(1, at(d)) for d in (1, 4, 5, 6, 9)] + [(2, at(1))], "id long, ingestion_timestamp timestamp_ntz"), periods)
    assert sorted((r.id, r.ingestion_timestamp.day, r.title_then) for r in then.collect()) == [(1, 1, "A"), (1, 4, "A"), (1, 5, "B"), (1, 6, "B"), (1, 9, "A"), (2, 1, None)]


def test_reconciliation_after_a_load_finds_nothing(spark, data_root):
    from marquee.plans.reconcile import silver_reconciliation
    silver = jobs.silver_movies(spark, os.path.join(data_root, "sf0.001"))
    altered = silver.withColumn("title", F.when(F.col("id") == 4201, "x").otherwise(F.col("title")))
    for loaded, changes in ((silver.unionByName(silver), 0), (altered, 1)):
        rows = silver_reconciliation(silver, loaded).collect()
        assert rows and all((r.missing, r.unexpected) == (0, 0) and r.expected_movies == r.loaded_movies and r.altered <= changes for r in rows)
        assert bool(sum(r.altered for r in rows)) == bool(changes)


def test_outages_of_feeds(spark):
    # Made-up arrivals: feed a misses Friday 9 and Monday 12 January 2026, feed b stops.
    key = lambda feed: f"bronze/popular/feed%3D{feed}/x.json"
    times = {"a": [(5, 14), (6, 1), (16, 15), (19, 14), (23, 14)], "b": [(9, 14), (9, 14)]}
    rows = [(key(f), dt.datetime(2026, 1, d, h)) for f, at in times.items() for d, h in at]
    found = outages.missed_fetches(spark.createDataFrame(rows, "object_key string, event_time timestamp_ntz")).collect()
    at = lambda d, h=14: dt.datetime(2026, 1, d, h)
    assert sorted(map(tuple, found)) == [("a", at(9), at(12), 2, at(16, 15)), ("b", at(12), at(19), 3, None)]


def test_combinations_of_a_common_genre_are_spread_and_all_meet(spark):
    rows = [(["Drama", f"g{i:03}"], 1.0, i, "Drama") for i in range(200)]
    leaders = spark.createDataFrame(rows, "names array<string>, score double, id long, name string")
    met = similar._meetings(leaders)
    assert met.select("names", "other").distinct().count() == met.count() == 200 * 200
    shares = [r["count"] for r in met.groupBy("name", "part").count().collect()]
    assert len(shares) == similar.SPREAD and max(shares) < 200 * 200 / 5
