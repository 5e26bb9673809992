"""The command line resolves plan functions by name and writes their result."""

from __future__ import annotations

import pytest

from tablewright.__main__ import main, resolve
from tablewright.plans import apps, salaries


def test_resolve_by_module_and_function():
    assert resolve("salaries.salary_yoy") is salaries.salary_yoy
    with pytest.raises(SystemExit):
        resolve("salaries.no_such_job")
    with pytest.raises(SystemExit):
        resolve("salary_yoy")


def test_runs_a_job_and_writes_it(spark, sf0001, tmp_path):
    out = str(tmp_path / "yoy")
    assert main(["salaries.top_paying_titles", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == salaries.top_paying_titles(spark, sf0001).count()


def test_report_arguments_come_from_the_command_line(spark, sf0001, tmp_path):
    out = str(tmp_path / "games")
    assert main(["apps.below_category_mean", sf0001, "--set", "category=GAME", "--out", out]) == 0
    want = apps.below_category_mean(spark, sf0001, "GAME")
    assert spark.read.parquet(out).count() == want.count() > 0
    with pytest.raises(SystemExit):
        main(["apps.below_category_mean", sf0001, "--set", "kind=GAME"])
