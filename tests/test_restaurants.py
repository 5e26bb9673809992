"""Restaurant cleaning steps and analyses against their DuckDB statements."""

from __future__ import annotations

import decimal

import pytest

from tablewright.plans import restaurants as R
from tablewright.sources.tables import RESTAURANTS
from tests.oracle import assert_same

CASES = [
    (R.clean_restaurants, R.CLEAN_RESTAURANTS_SQL),
    (R.clean_restaurants_missing_only, R.CLEAN_RESTAURANTS_MISSING_ONLY_SQL),
    (R.list_columns, R.LIST_COLUMNS_SQL),
    (R.blank_profile, R.BLANK_PROFILE_SQL),
    (R.missing_value_profile, R.MISSING_VALUE_PROFILE_SQL),
    (R.new_restaurants_preview, R.NEW_RESTAURANTS_PREVIEW_SQL),
    (R.unvoted_rated_preview, R.UNVOTED_RATED_PREVIEW_SQL),
    (R.type_fill_preview, R.TYPE_FILL_PREVIEW_SQL),
    (R.label_untried_dishes, R.LABEL_UNTRIED_DISHES_SQL),
    (R.label_unliked_dishes, R.LABEL_UNLIKED_DISHES_SQL),
    (R.group_rating_means, R.GROUP_RATING_MEANS_SQL),
    (R.impute_rating, R.IMPUTE_RATING_SQL),
    (R.zero_unvoted_rating, R.ZERO_UNVOTED_RATING_SQL),
    (R.fill_type_from_style, R.FILL_TYPE_FROM_STYLE_SQL),
    (R.recode_type, R.RECODE_TYPE_SQL),
    (R.distinct_types, R.DISTINCT_TYPES_SQL),
    (R.top_dishes_per_location, R.TOP_DISHES_PER_LOCATION_SQL),
    (R.cuisine_counts, R.CUISINE_COUNTS_SQL),
    (R.duplicate_listings, R.DUPLICATE_LISTINGS_SQL),
    (R.cost_by_type, R.COST_BY_TYPE_SQL),
    (R.online_order_rating_gap, R.ONLINE_ORDER_RATING_GAP_SQL),
    (R.restaurant_outlets, R.RESTAURANT_OUTLETS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


D = decimal.Decimal

# Small made-up listings covering each rule's edge: NULL and '' dishes, 'NA' types,
# NULL styles, rated rows without votes and a group without donors.
EDGE_ROWS = [
    (1, "A", "Yes", "No", D("0.00"), 0, "L1", "Cafe", "NA", "X", D("100.00"), "NA"),
    (2, "B", "Yes", "No", D("4.00"), 10, "L1", "Cafe", "Tea", "X", D("100.00"), "Cafes"),
    (3, "C", "No", "No", D("3.00"), 10, "L1", "Cafe", "Tea", "X", D("100.00"), "Desserts"),
    (4, "D", "No", "No", D("0.00"), 5, "L1", "Cafe", "NA", "X", D("100.00"), None),
    (5, "E", "No", "No", D("0.00"), 5, "L1", "Cafe", "Cake", "X", D("100.00"), ""),
    (6, "F", "No", "No", D("4.50"), 0, "L2", None, "Cake", None, D("0.00"), "NA"),
    (7, "G", "No", "No", D("0.00"), 5, "L2", None, None, "", D("10.00"), "Fine Dining"),
    (8, "H", "No", "No", D("3.10"), 5, "L3", "Bar, Pub", "", "Y", D("10.00"), "NA"),
]


def test_cleaning_edge_rows(spark):
    raw = spark.createDataFrame(EDGE_ROWS, RESTAURANTS)
    got = {r.name: r for r in R.clean(raw).collect()}
    assert got["A"].dish_liked == R.UNTRIED and got["A"].type == "Cafe"
    # 'NA' dish on a voted row is relabelled, then imputed from the donors B and C
    assert got["D"].dish_liked == R.UNLIKED and got["D"].rating == D("3.50")
    assert got["B"].rating == D("3.50") and got["B"].type == "Cafe"
    assert got["C"].type == "Dessert Parlor"
    assert got["E"].rating == D("3.50") and got["E"].type == ""
    # no votes: rating zeroed; NULL style leaves the filled type NULL
    assert got["F"].rating == D("0.00") and got["F"].type is None
    assert got["G"].rating == D("0.00") and got["G"].type == "Dine-out"
    # '' dish is a donor and a target; the first style is untrimmed text before ','
    assert got["H"].rating == D("3.10") and got["H"].type == "Bar"
    kept = {r.name: r for r in R.clean(raw, only_missing=True).collect()}
    assert kept["B"].rating == D("4.00") and kept["E"].rating == D("3.50")
    assert raw.count() == R.clean(raw).count()


def test_cleaning_run_writes_and_profiles(spark, sf0001, tmp_path):
    from tablewright.sources.tables import restaurants

    run = R.run_cleaning(spark, restaurants(spark, sf0001), str(tmp_path / "clean"))
    assert run.columns == RESTAURANTS.fieldNames()
    assert set(run.blank_profile) == set(R.CLEANED_COLUMNS)
    assert run.cleaned.count() == restaurants(spark, sf0001).count()
    assert set(run.previews) == {"untried", "rated_without_votes", "type_fill", "group_means"}
