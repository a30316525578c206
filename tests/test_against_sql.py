"""Every batch query with a DuckDB statement matches it, on the regular
tables and on the small copy with nulls, repeats and repeated keys."""

import os

import pytest

from marquee import jobs
from marquee.statements import statements

from tests.compare import assert_same

SQL = statements()
ORDERED = {"genre_performance_sorted", "movie_ranking_sorted", "overexposed_sorted", "genre_trend_sorted", "top_movies"}
BATCH = sorted(name for name in SQL if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_statement(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, tables)
    assert_same(result, tables, SQL[name], ordered=name in ORDERED)
