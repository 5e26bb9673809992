"""Physical plans of the batch analyses: no Python evaluation, no window over one partition,
filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from tablewright.plans import apps as A
from tablewright.plans import prices as P
from tablewright.plans import restaurants as R
from tablewright.plans import salaries as S

BATCH = [
    S.remote_manager_locations, S.top_entry_level_locations, S.high_pay_remote_share, S.entry_pay_vs_title_mean,
    S.best_location_per_title, S.sustained_growth_by_location, S.sustained_growth_as_of, S.sustained_growth_strict,
    S.growth_streak_by_location, S.remote_mix_shift, S.salary_yoy, S.salary_year_pivot, S.entry_location_vs_market,
    S.remote_rate_by_level, S.location_title_pay_rank, S.level_pay_summary, S.title_pay_percentiles,
    S.residence_abroad_share, S.duplicate_salary_rows, S.top_paying_titles,
    A.top_rated_categories, A.top_rated_free_categories, A.top_revenue_categories, A.category_share,
    A.best_type_per_category, A.max_genre_delimiters, A.split_genres, A.below_category_mean, A.genre_app_counts,
    A.duplicate_apps,
    P.restore_mismatches, P.price_change_summary, P.most_attacked_apps, P.price_changes_by_category, P.prices_as_of,
    P.late_price_updates, P.heavy_hitter_apps_approx, P.distinct_apps_updated_daily_approx, P.price_restore,
    R.impute_rating, R.group_rating_means, R.top_dishes_per_location, R.cuisine_counts, R.duplicate_listings,
    R.cost_by_type, R.online_order_rating_gap, R.distinct_types, R.missing_value_profile,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH, ids=[f.__name__ for f in BATCH])
def test_plan_shape(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    # a window without a partition spec runs in a single task
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [" in line, line
            spec = line.split("], [", 1)[1]
            assert not spec.startswith("]"), line


def test_filters_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(S.remote_manager_locations(spark, sf0001))
    assert "PushedFilters: [IsNotNull(salary_in_usd), IsNotNull(remote_ratio), IsNotNull(job_title)" in plan or (
        "StringContains(job_title,Manager)" in plan
    )
    assert "ReadSchema: struct<job_title:string,salary_in_usd:int,remote_ratio:int,company_location:string>" in plan


def test_top_k_needs_no_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(A.top_revenue_categories(spark, sf0001))
