"""App-store analyses against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.plans import apps as A
from tests.oracle import assert_same

CASES = [
    (A.top_rated_categories, A.TOP_RATED_CATEGORIES_SQL),
    (A.top_rated_free_categories, A.TOP_RATED_FREE_CATEGORIES_SQL),
    (A.top_revenue_categories, A.TOP_REVENUE_CATEGORIES_SQL),
    (A.category_share, A.CATEGORY_SHARE_SQL),
    (A.best_type_per_category, A.BEST_TYPE_PER_CATEGORY_SQL),
    (A.max_genre_delimiters, A.MAX_GENRE_DELIMITERS_SQL),
    (A.split_genres, A.SPLIT_GENRES_SQL),
    (A.below_category_mean, A.BELOW_CATEGORY_MEAN_SQL),
    (A.genre_app_counts, A.GENRE_APP_COUNTS_SQL),
    (A.duplicate_apps, A.DUPLICATE_APPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_split_rebuilds_value(spark, sf001):
    df = A.split_genres(spark, sf001).where(F.col("Genres").contains(";"))
    bad = df.where(F.concat("Genres_1", F.lit(";"), "Genres_2") != F.col("Genres")).count()
    assert bad == 0


def test_split_edge_values(spark):
    df = spark.createDataFrame([(";B",), ("A;",), ("A;B;C",), ("A",), ("",)], "Genres string")
    got = [tuple(r) for r in A.split_once(df, "Genres", ";", ("g1", "g2")).collect()]
    assert got == [(";B", "", "B"), ("A;", "A", ""), ("A;B;C", "A", "B;C"), ("A", "A", ""), ("", "", "")]


def test_unknown_category_gives_no_rows(spark, sf001):
    assert A.below_category_mean(spark, sf001, category="NO SUCH CATEGORY").count() == 0


def test_category_is_bound_not_spliced(spark, sf001):
    # a category value that would break a spliced SQL string
    assert A.below_category_mean(spark, sf001, category="x' OR '1'='1").count() == 0


@pytest.mark.parametrize("category", ["FINANCE", "GAME", "NO SUCH CATEGORY", "x' OR '1'='1"])
def test_sql_report_equals_dataframe_report(spark, sf001, category):
    a = A.category_report_sql(spark, sf001, category)
    b = A.below_category_mean(spark, sf001, category)
    assert a.columns == b.columns
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_report_is_callable_from_sql(spark, sf0001):
    A.register_category_report(spark, sf0001)
    for category in ("FINANCE", "NO SUCH CATEGORY"):
        got, want = spark.sql(f"SELECT * FROM category_report('{category}')"), A.below_category_mean(spark, sf0001, category)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
