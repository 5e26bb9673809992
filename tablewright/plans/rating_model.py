"""Predicting restaurant ratings from listing features with Spark ML.

Listings that carry votes but no rating are the imputation targets. A gradient-
boosted tree regressor learns the rating of rated, voted listings from votes,
cost, ordering and booking flags, the number of liked dishes and cuisines, and
smoothed mean ratings of the listing's area, style, type and (area, style) pair
(target encodings computed from the fitting rows only). The group-mean predictor
is kept as a fallback: a validation split of the training rows picks the blend of
model and group mean with the lowest mean absolute error.

Everything runs as Spark jobs: the encodings are grouped aggregates joined back,
the model is Spark ML's distributed GBT, and scoring is a projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import split_items
from tablewright.sources.tables import restaurants

ENCODED = {
    "enc_pair": ["location", "rest_type"],
    "enc_location": ["location"],
    "enc_style": ["rest_type"],
    "enc_type": ["type"],
}
SMOOTHING = 5.0
BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def is_rated() -> Column:
    return (F.col("rating") != 0) & (F.col("votes") != 0)


def is_target() -> Column:
    return (F.col("rating") == 0) & (F.col("votes") != 0)


def held_out_rule() -> Column:
    """Rated listings kept out of training to measure the model (row numbers ending in 0)."""
    return is_rated() & (F.col("a") % 10 == 0)


def _base_features(df: DataFrame) -> DataFrame:
    dishes = F.when(F.col("dish_liked") != F.lit("NA"), F.size(split_items("dish_liked", ",", trim=True)))
    return df.withColumns(
        {
            "f_log_votes": F.log1p(F.col("votes").cast("double")),
            "f_cost": F.col("approx_cost").cast("double"),
            "f_online": (F.col("online_order") == "Yes").cast("double"),
            "f_book": (F.col("book_table") == "Yes").cast("double"),
            "f_dishes": F.coalesce(dishes, F.lit(0)).cast("double"),
            "f_cuisines": F.size(split_items("cuisines", ",", trim=True)).cast("double"),
        }
    )


def _encode(df: DataFrame, fit: DataFrame, prior: Column) -> DataFrame:
    """Join smoothed mean ratings of each grouping learnt on ``fit``; unseen groups get the prior."""
    out = df
    for name, keys in ENCODED.items():
        stats = fit.groupBy(*keys).agg(F.sum("label").alias("__s"), F.count(F.lit(1)).alias("__n"))
        enc = stats.select(
            *keys, ((F.col("__s") + prior * SMOOTHING) / (F.col("__n") + SMOOTHING)).alias(name)
        )
        out = _left_join_null_safe(out, enc, keys)
        out = out.withColumn(name, F.coalesce(F.col(name), prior))
    return out


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (a NULL style is a group of its own)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, on=cond, how="left").drop(*[f"__r_{k}" for k in keys])


def _baseline(df: DataFrame, fit: DataFrame, overall: Column) -> DataFrame:
    pair = fit.groupBy("location", "rest_type").agg(F.avg("label").alias("baseline"))
    return _left_join_null_safe(df, pair, ["location", "rest_type"]).withColumn(
        "baseline", F.coalesce(F.col("baseline"), overall)
    )


def predict_ratings(df: DataFrame, seed: int = 7) -> DataFrame:
    """``a, held_out, predicted_rating`` for held-out rated rows and for unrated voted rows."""
    data = _base_features(df).withColumn("label", F.col("rating").cast("double"))
    training = data.where(is_rated() & ~held_out_rule())
    scoring = data.where(held_out_rule() | is_target())
    validation_rule = F.abs(F.xxhash64(F.col("a"), F.lit(seed))) % 10 == 0
    fit, valid = training.where(~validation_rule), training.where(validation_rule)
    if training.isEmpty():
        # nothing to learn from: every row gets the middle of the rating scale
        midpoint = F.lit(3).cast("decimal(4,2)")
        return scoring.select("a", held_out_rule().alias("held_out"), midpoint.alias("predicted_rating"))
    features = ["f_log_votes", "f_cost", "f_online", "f_book", "f_dishes", "f_cuisines", *ENCODED]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            GBTRegressor(labelCol="label", featuresCol="features", maxIter=20, maxDepth=5, seed=seed),
        ]
    )

    def learn_and_score(known: DataFrame, rows: DataFrame) -> DataFrame:
        prior = known.select(F.avg("label")).scalar()
        model = pipeline.fit(_encode(known, known, prior))
        return _baseline(model.transform(_encode(rows, known, prior)), known, prior)

    # rows held back choose the blend; the model that is used then learns from all training rows
    w = BLEND_WEIGHTS[len(BLEND_WEIGHTS) // 2]
    if not fit.isEmpty() and not valid.isEmpty():
        errors = learn_and_score(fit, valid).agg(
            *[F.avg(F.abs(F.col("prediction") * x + F.col("baseline") * (1 - x) - F.col("label"))).alias(f"w{i}")
              for i, x in enumerate(BLEND_WEIGHTS)]
        ).first()
        w = BLEND_WEIGHTS[min(range(len(BLEND_WEIGHTS)), key=lambda i: errors[f"w{i}"])]
    out = learn_and_score(training, scoring)
    blended = F.col("prediction") * w + F.col("baseline") * (1 - w)
    clipped = F.least(F.greatest(blended, F.lit(1.0)), F.lit(5.0))
    return out.select(
        "a",
        held_out_rule().alias("held_out"),
        F.round(clipped, 2).cast("decimal(4,2)").alias("predicted_rating"),
    )


def rating_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for held-out rated listings and for voted listings without a rating."""
    return predict_ratings(restaurants(spark, data_dir))
