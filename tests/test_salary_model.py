"""The pay model against the mean pay of a title and level, on the latest year it has not seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.plans.salary_model import PROFILE, pay_by_profile, salary_model
from tablewright.sources.tables import SALARIES, salaries


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_errors_stay_below_group_means(spark, request, tables):
    folder = request.getfixturevalue(tables)
    predicted = salary_model(spark, folder).toPandas()
    rows = salaries(spark, folder).toPandas()
    latest = rows[rows.work_year == rows.work_year.max()]
    earlier = rows[rows.work_year < rows.work_year.max()]
    assert not predicted.duplicated(PROFILE).any() and predicted.records.sum() == len(latest)
    judged = latest.merge(predicted, on=PROFILE)
    means = earlier.groupby(["experience_level", "job_title"]).salary_in_usd.mean().rename("mean")
    judged = judged.join(means, on=["experience_level", "job_title"]).fillna({"mean": earlier.salary_in_usd.mean()})
    assert len(judged) == len(latest) and (judged.predicted_usd > 0).all()
    error = (judged.predicted_usd - judged.salary_in_usd).abs().mean()
    assert error < 0.9 * (judged["mean"] - judged.salary_in_usd).abs().mean()


def test_one_year_or_no_rows(spark, sf0001):
    assert pay_by_profile(spark.createDataFrame([], SALARIES)).count() == 0
    assert pay_by_profile(salaries(spark, sf0001).where(F.col("work_year") == 2024)).count() == 0
