"""The rating model: output shape, range, and held-out error against the group-mean baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.plans.rating_model import rating_model_impute
from tablewright.sources.tables import restaurants


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_beats_group_mean_baseline(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = restaurants(spark, data_dir)
    out = rating_model_impute(spark, data_dir).cache()
    rated = (F.col("rating") != 0) & (F.col("votes") != 0)
    held = raw.where(rated & (F.col("a") % 10 == 0))
    targets = raw.where((F.col("rating") == 0) & (F.col("votes") != 0))
    assert out.count() == held.count() + targets.count()
    assert out.select("a").distinct().count() == out.count()
    assert out.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    assert out.where("held_out").count() == held.count()
    train = raw.where(rated & (F.col("a") % 10 != 0))
    overall = train.select(F.avg(F.col("rating").cast("double"))).first()[0]
    pair = train.groupBy("location", "rest_type").agg(F.avg(F.col("rating").cast("double")).alias("b"))
    h = held.join(pair, on=[held.location.eqNullSafe(pair.location), held.rest_type.eqNullSafe(pair.rest_type)], how="left")
    h = h.select("a", F.col("rating").cast("double").alias("y"), F.coalesce("b", F.lit(overall)).alias("b"))
    j = h.join(out.where("held_out").select("a", F.col("predicted_rating").cast("double").alias("p")), "a")
    errs = j.agg(F.avg(F.abs(F.col("p") - F.col("y"))).alias("model"), F.avg(F.abs(F.col("b") - F.col("y"))).alias("base")).first()
    assert errs.model <= errs.base, errs
