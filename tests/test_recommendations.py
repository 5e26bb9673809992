"""Similar apps by genre: against a comparison of all pairs of apps, and small cases worked out by hand."""

from __future__ import annotations

import pytest

from tablewright.plans import recommendations as R
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_equals_comparison_of_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(R.app_recommendations(spark, data_dir), data_dir, R.APP_RECOMMENDATIONS_SQL)


def test_small_store(spark):
    # made-up apps: one on two rows, one without genres, one whose genre nobody shares
    rows = [
        ("a", "Action;Puzzle", 4.0, 10), ("a", "Action", 4.5, 5), ("b", "Action", 3.0, 1), ("c", "Puzzle;;Action", None, 7),
        ("d", "Puzzle", 5.0, 1), ("e", None, 5.0, 1), ("f", "Maps", 5.0, 1), (None, "Action", 5.0, 1),
    ]
    listings = spark.createDataFrame(rows, "App string, Genres string, Rating double, Reviews long")
    got = {}
    for r in R.recommend_apps(listings, most=2).orderBy("App", "rec_rank").collect():
        got.setdefault(r.App, []).append((r.similar_app, r.similarity))
    assert got == {"a": [("c", 1.0), ("d", 0.5)], "b": [("a", 0.5), ("c", 0.5)], "c": [("a", 1.0), ("d", 0.5)], "d": [("a", 0.5), ("c", 0.5)]}
