"""What a job pays: an additive model of the logarithm of pay, learned with grouped means.

Starting from the overall mean, each step takes the mean of what is still unexplained per value
of one or two columns, and adds it to the prediction. A group's mean counts less the fewer
records it has, so rare values stay near what the coarser groups before them say, and unseen
values change nothing. Working on logarithms keeps the few extreme salaries from pulling
predictions up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root
from tablewright.sources.tables import salaries

PROFILE = ["experience_level", "employment_type", "job_title", "employee_residence", "remote_ratio", "company_location", "company_size"]
# Titles are compared without regard to case and outer spaces.
TITLE = "__title"
STEPS = [
    ["experience_level"],
    [TITLE],
    ["company_location"],
    ["experience_level", TITLE],
    ["company_size"],
    ["employee_residence"],
    ["remote_ratio"],
    ["employment_type"],
    ["company_location", TITLE],
]
# Records a group needs before its own mean counts for half.
DOUBT = 20


def pay_by_profile(records: DataFrame, steps: list[list[str]] = STEPS, doubt: float = DOUBT) -> DataFrame:
    """Per job profile of the latest ``work_year``: its ``records`` and ``predicted_usd``.

    Only earlier years' pay is learned from; without any, there are no rows. All profiles, old
    and new, are first reduced to their number of records and sum of logarithms, which is all
    the steps need. A null in a profile is a value that explains nothing.
    """
    latest = records.agg(F.max("work_year")).scalar()
    earlier = F.col("work_year") < F.col("__latest")
    profiles = records.withColumn("__latest", latest).groupBy(*PROFILE).agg(
        F.count_if(~earlier).alias("records"),
        F.count_if(earlier).alias("__n"),
        F.coalesce(F.sum(F.when(earlier, F.log(F.greatest("salary_in_usd", F.lit(1))))), F.lit(0.0)).alias("__left"),
    )
    checkpoint_root(records.sparkSession)
    profiles = profiles.withColumn(TITLE, F.lower(F.trim("job_title"))).checkpoint()
    mean = profiles.agg(F.try_divide(F.sum("__left"), F.sum("__n"))).scalar()
    fitted = profiles.withColumn("__log", mean).withColumn("__left", F.col("__left") - F.col("__n") * F.col("__log"))
    for step in steps:
        effect = fitted.groupBy(*step).agg((F.sum("__left") / (F.sum("__n") + doubt)).alias("__effect"))
        joined = fitted.join(effect, step, "left").withColumn("__effect", F.coalesce("__effect", F.lit(0.0)))
        changed = {"__log": F.col("__log") + F.col("__effect"), "__left": F.col("__left") - F.col("__n") * F.col("__effect")}
        # each step reads the one before twice; unless it is written, that doubles at every step
        fitted = joined.withColumns(changed).drop("__effect").checkpoint()
    return fitted.where("records > 0 AND __log IS NOT NULL").select(*PROFILE, "records", F.exp("__log").alias("predicted_usd"))


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted USD pay of every job profile of the latest year, learned from the years before."""
    return pay_by_profile(salaries(spark, data_dir))
