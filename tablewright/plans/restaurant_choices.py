"""Choosing restaurants, menus and keys: best value, dishes liked together, column dependencies."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators import dependencies
from tablewright.plans.restaurants import CLEANED_COLUMNS, RESTAURANT_OUTLETS_SQL, restaurant_outlets
from tablewright.sources.tables import restaurants

# Ratings have two decimals and four digits; shifted to be positive they fit this many bits.
RATING_BITS = 15


def unbeaten(offers: DataFrame, group: list[str]) -> DataFrame:
    """Rows of ``offers`` that no other row of their group beats on rating, votes and price together.

    Another row beats one if it is no worse in all three and better in one; equal rows stay.

    No pairs are formed. Two ratings differ first at one binary digit, where the higher has a
    one. So for each digit, rows that agree on all digits before it are sorted by price, and
    the most votes so far among those with a one are compared with the rows that have a zero.
    """
    level = (F.col("rating") * 100).cast("int") + 10_000
    # fewer votes at the same rating and price are beaten, so one row stands for them all
    best = offers.groupBy(*group, "rating", "approx_cost").agg(F.max("votes").alias("votes")).withColumn("level", level)
    cheaper = Window.partitionBy(*group, "rating").orderBy("approx_cost").rowsBetween(Window.unboundedPreceding, -1)
    most = F.coalesce(F.max("votes").over(cheaper) >= F.col("votes"), F.lit(False))
    best = best.withColumn("beaten", most).where(~F.col("beaten"))

    digits = best.withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(RATING_BITS - 1))))
    digits = digits.withColumn("before", F.expr("shiftright(level, digit + 1)")).withColumn("higher", F.expr("shiftright(level, digit) % 2 = 1"))
    as_cheap = Window.partitionBy(*group, "digit", "before").orderBy("approx_cost")
    rival = F.max(F.when(F.col("higher"), F.col("votes"))).over(as_cheap)
    compared = digits.withColumn("beaten", ~F.col("higher") & F.coalesce(rival >= F.col("votes"), F.lit(False)))
    keys = [*group, "rating", "approx_cost", "votes"]
    kept = compared.groupBy(*keys).agg(F.bool_or("beaten").alias("beaten")).where(~F.col("beaten")).drop("beaten")
    return offers.join(kept, keys, "left_semi").select(offers.columns)


def best_value_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and cuisine, the rated outlets that no other one there beats on rating, votes and price."""
    rated = restaurant_outlets(spark, data_dir).where((F.col("rating") != 0) & (F.col("votes") != 0))
    offers = rated.select("location", F.explode("cuisines").alias("cuisine"), "name", "rating", "votes", "approx_cost")
    return unbeaten(offers, ["location", "cuisine"])


BEST_VALUE_RESTAURANTS_SQL = f"""
WITH outlets AS ({RESTAURANT_OUTLETS_SQL}),
o AS (SELECT location, unnest(cuisines) AS cuisine, name, rating, votes, approx_cost FROM outlets WHERE rating <> 0 AND votes <> 0)
SELECT * FROM o WHERE NOT EXISTS (
  SELECT 1 FROM o b WHERE b.location = o.location AND b.cuisine = o.cuisine
    AND b.rating >= o.rating AND b.votes >= o.votes AND b.approx_cost <= o.approx_cost
    AND (b.rating, b.votes, b.approx_cost) <> (o.rating, o.votes, o.approx_cost))
"""


def menus(listings: DataFrame) -> DataFrame:
    """Column ``dishes``: each restaurant's different sets of liked dishes, sorted; listings without any have none."""
    pieces = F.transform(F.split("dish_liked", ","), lambda d: F.trim(d))
    dishes = F.array_sort(F.array_distinct(F.filter(pieces, lambda d: ~d.isin("", "NA"))))
    return listings.select("name", "location", dishes.alias("dishes")).where(F.size("dishes") > 0).distinct().select("dishes")


def dishes_together(listings: DataFrame, least: int = 10, least_share: float = 0.001) -> DataFrame:
    """Every combination of dishes on at least ``least`` menus and ``least_share`` of them all.

    ``lift`` says how much more often its dishes stand together than if they were liked
    independently of each other.
    """
    sets = menus(listings)
    total = sets.count()
    needed = max(least, ceil(total * Fraction(str(least_share))))
    # half a menu less, so that rounding can't lose a combination that is just frequent enough
    support = min(1.0, (needed - 0.5) / max(total, 1))
    frequent = FPGrowth(itemsCol="dishes", minSupport=support).fit(sets).freqItemsets.where(F.col("freq") >= needed)
    frequent = frequent.select(F.array_sort("items").alias("items"), "freq")
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("dish"), F.log(F.col("freq") / total).alias("log_share"))
    several = frequent.where(F.size("items") > 1)
    alone = several.select("items", "freq", F.explode("items").alias("dish")).join(single, "dish")
    chance = alone.groupBy("items", "freq").agg(F.exp(F.sum("log_share")).alias("chance"))
    return chance.select(
        F.array_join("items", ", ").alias("dishes"), F.size("items").alias("size"), F.col("freq").alias("menus"), (F.col("freq") / total / F.col("chance")).alias("lift")
    )


def dish_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes liked together on at least 10 menus and 0.1% of all menus, for planning menus and offers."""
    return dishes_together(restaurants(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which restaurant columns determine which others, before choosing keys for merging or imputing."""
    return dependencies.column_dependencies(restaurants(spark, data_dir), CLEANED_COLUMNS)


def _dependency_sql(determinant: tuple[str, ...], dependent: str) -> str:
    keys = ", ".join(determinant)
    return f"""SELECT '{','.join(determinant)}' AS determinant, '{dependent}' AS dependent, count(*)::BIGINT AS groups,
  coalesce(sum(n - most), 0)::BIGINT AS violations
FROM (SELECT sum(n) AS n, max(n) AS most FROM (SELECT {keys}, count(*) AS n FROM restaurants GROUP BY {keys}, {dependent}) GROUP BY {keys})"""


COLUMN_DEPENDENCIES_SQL = "\nUNION ALL ".join(
    _dependency_sql(d, c) for size in (1, 2) for d in combinations(CLEANED_COLUMNS, size) for c in CLEANED_COLUMNS if c not in d
)
