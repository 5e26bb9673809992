"""Salary analyses against their DuckDB statements, on generated and odd tables."""

from __future__ import annotations

import math

import pytest

from tablewright.plans import salaries as S
from tests.oracle import assert_same, duck_rows

CASES = [
    (S.remote_manager_locations, S.REMOTE_MANAGER_LOCATIONS_SQL),
    (S.top_entry_level_locations, S.TOP_ENTRY_LEVEL_LOCATIONS_SQL),
    (S.high_pay_remote_share, S.HIGH_PAY_REMOTE_SHARE_SQL),
    (S.entry_pay_vs_title_mean, S.ENTRY_PAY_VS_TITLE_MEAN_SQL),
    (S.best_location_per_title, S.BEST_LOCATION_PER_TITLE_SQL),
    (S.sustained_growth_by_location, S.SUSTAINED_GROWTH_SQL),
    (S.sustained_growth_as_of, S.SUSTAINED_GROWTH_AS_OF_SQL),
    (S.sustained_growth_strict, S.SUSTAINED_GROWTH_STRICT_SQL),
    (S.growth_streak_by_location, S.GROWTH_STREAK_BY_LOCATION_SQL),
    (S.remote_mix_shift, S.REMOTE_MIX_SHIFT_SQL),
    (S.salary_yoy, S.SALARY_YOY_SQL),
    (S.salary_year_pivot, S.SALARY_YEAR_PIVOT_SQL),
    (S.entry_location_vs_market, S.ENTRY_LOCATION_VS_MARKET_SQL),
    (S.remote_rate_by_level, S.REMOTE_RATE_BY_LEVEL_SQL),
    (S.location_title_pay_rank, S.LOCATION_TITLE_PAY_RANK_SQL),
    (S.level_pay_summary, S.LEVEL_PAY_SUMMARY_SQL),
    (S.residence_abroad_share, S.RESIDENCE_ABROAD_SHARE_SQL),
    (S.duplicate_salary_rows, S.DUPLICATE_SALARY_ROWS_SQL),
    (S.top_paying_titles, S.TOP_PAYING_TITLES_SQL),
    (S.standard_job_titles, S.STANDARD_JOB_TITLES_SQL),
    (S.like_for_like_pay, S.LIKE_FOR_LIKE_PAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_yoy_sorted_descending(spark, sf001):
    yoy = [r.YOY for r in S.salary_yoy(spark, sf001).collect()]
    assert yoy == sorted(yoy, reverse=True)


def test_streak_law_matches_sustained_growth(spark, sf001):
    streak = {r.company_location for r in S.growth_streak_by_location(spark, sf001).where("streak >= 2").collect()}
    grown = {r.company_location for r in S.sustained_growth_by_location(spark, sf001).collect()}
    assert streak == grown


def test_strict_growth_is_subset(spark, sf001):
    strict = {r.company_location for r in S.sustained_growth_strict(spark, sf001).collect()}
    grown = {r.company_location for r in S.sustained_growth_by_location(spark, sf001).collect()}
    assert strict <= grown


def test_as_of_next_year_is_empty(spark, sf001):
    import datetime as dt

    assert S.sustained_growth_as_of(spark, sf001, as_of=dt.date(2025, 1, 1)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentiles_within_rank_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.job_title: r for r in S.title_pay_percentiles(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, "SELECT job_title, list(salary_in_usd ORDER BY salary_in_usd) FROM salaries GROUP BY 1")
    assert len(got) == len(rows)
    for title, values in rows:
        n = len(values)
        r = got[title]
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = math.floor(0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (title, q, v)


def test_report_bundle_writes_every_answer(spark, sf0001, tmp_path):
    summary = {r.question: r for r in S.write_salary_reports(spark, sf0001, str(tmp_path / "bundle")).collect()}
    assert set(summary) == set(S.REPORT_QUESTIONS)
    for name, query in S.REPORT_QUESTIONS.items():
        written = spark.read.parquet(summary[name].path)
        expected = query(spark, sf0001)
        assert summary[name].rows == expected.count()
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
