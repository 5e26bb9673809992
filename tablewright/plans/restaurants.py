"""Restaurant listing cleaning and analyses over the ``restaurants`` table.

The cleaning job is a chain of row-preserving rewrites (``DataFrame.transform``):
Spark collapses the projections into one pipelined stage, and the only shuffle is
the donor-mean aggregation feeding the imputation join. Missing values keep their
four spellings apart (NULL, '', 'NA', 0) because each rule treats them differently.

Each query has a DuckDB statement beside it (``*_SQL``) over a view ``restaurants``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import rounded_mean
from tablewright.functions.text import before_first, split_items
from tablewright.operators import profiling
from tablewright.operators.updates import fill_from_first_token, recode, update_from, update_where
from tablewright.session import run_dir
from tablewright.sources.tables import RESTAURANTS, restaurants

ROW_NUMBER = "a"
CLEANED_COLUMNS = [c for c in RESTAURANTS.fieldNames() if c != ROW_NUMBER]
GROUP = ["location", "rest_type"]

UNTRIED = "No dishes tried"
UNLIKED = "No dishes liked yet :("
# Listing types merged into one label each by the cleaning job.
TYPE_RECODING = {
    "Cafes": "Cafe",
    "Fine Dining": "Dine-out",
    "Casual Dining": "Dine-out",
    "Sweet Shop": "Dessert Parlor",
    "Desserts": "Dessert Parlor",
}



def _rounded_mean_sql(col: str) -> str:
    s = f"sum({col} * 100)::HUGEINT"
    n = f"count({col})"
    return f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2))"


# ---------------------------------------------------------------- rule predicates

def untried_rule() -> Column:
    """Unrated, unvoted listings whose dish is exactly 'NA'."""
    return (F.col("rating") == 0) & (F.col("votes") == 0) & (F.col("dish_liked") == F.lit("NA"))


def donor_rule() -> Column:
    """Listings whose rating can seed a group mean: rated, voted, dish known (any text)."""
    return (F.col("rating") != 0) & (F.col("votes") != 0) & F.col("dish_liked").isNotNull()


def impute_target_rule(only_missing: bool) -> Column:
    """Listings whose rating is replaced by their group's donor mean."""
    cond = (F.col("votes") != 0) & F.col("dish_liked").isNotNull() & (F.col("dish_liked") != F.lit("NA"))
    return cond & (F.col("rating") == 0) if only_missing else cond


# ---------------------------------------------------------------- single steps

def label_untried(df: DataFrame) -> DataFrame:
    return update_where(df, untried_rule(), {"dish_liked": UNTRIED})


def label_unliked(df: DataFrame) -> DataFrame:
    return update_where(df, F.col("dish_liked") == F.lit("NA"), {"dish_liked": UNLIKED})


def donor_means(df: DataFrame) -> DataFrame:
    """Rounded mean donor rating per (location, rest_type), ``AvgRating`` decimal(6,2)."""
    return df.where(donor_rule()).groupBy(*GROUP).agg(rounded_mean("rating", 2, 2, 6).alias("AvgRating"))


def impute(df: DataFrame, only_missing: bool) -> DataFrame:
    """Set target ratings to their group's donor mean; NULL keys and groups without donors stay."""
    return update_from(df, donor_means(df), GROUP, {"rating": "AvgRating"}, cond=impute_target_rule(only_missing))


def zero_unvoted(df: DataFrame) -> DataFrame:
    return update_where(df, F.col("votes") == 0, {"rating": 0})


def fill_type(df: DataFrame) -> DataFrame:
    return fill_from_first_token(df, "type", "rest_type", ",", "NA")


def recode_types(df: DataFrame) -> DataFrame:
    return recode(df, "type", TYPE_RECODING)


def clean(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """The whole cleaning chain on a table without the row number, in its fixed order."""
    return (
        df.select(*CLEANED_COLUMNS)
        .transform(label_untried)
        .transform(label_unliked)
        .transform(lambda d: impute(d, only_missing))
        .transform(zero_unvoted)
        .transform(fill_type)
        .transform(recode_types)
    )


# ---------------------------------------------------------------- the cleaning job

@dataclass
class CleaningRun:
    """What a cleaning run produced: the checks made before cleaning and the written table."""

    columns: list[str]
    blank_profile: dict[str, int]
    previews: dict[str, DataFrame] = field(default_factory=dict)
    cleaned_path: str = ""
    cleaned: DataFrame | None = None


def run_cleaning(spark: SparkSession, raw: DataFrame, target: str, only_missing: bool = False) -> CleaningRun:
    """List columns, profile blanks, write the rule previews, clean and write to ``target``.

    The profile is one global aggregate (one small row to the driver). Each preview
    (the rows a rule will touch) is written next to the cleaned table under
    ``target_previews/<rule>``. The cleaned table is written once and read back, so
    later use does not recompute the chain.
    """
    columns = [r.column_name for r in profiling.list_columns(spark, raw).orderBy("position").collect()]
    profile = profiling.blank_profile(raw, exclude=[ROW_NUMBER]).first().asDict()
    previews = {
        "untried": raw.where(untried_rule()),
        "rated_without_votes": raw.where((F.col("votes") == 0) & (F.col("rating") != 0)),
        "type_fill": type_fill_candidates(raw),
        "group_means": donor_means(raw.transform(label_untried).transform(label_unliked)),
    }
    written = {}
    for name, preview in previews.items():
        path = f"{target.rstrip('/')}_previews/{name}"
        preview.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    clean(raw, only_missing).write.mode("errorifexists").parquet(target)
    return CleaningRun(columns, profile, written, target, spark.read.parquet(target))


def clean_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job as originally written (imputation overwrites real ratings)."""
    run = run_cleaning(spark, restaurants(spark, data_dir), run_dir(spark, "clean_restaurants"), only_missing=False)
    return run.cleaned


def clean_restaurants_missing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job imputing only missing (zero) ratings."""
    target = run_dir(spark, "clean_restaurants_missing_only")
    return run_cleaning(spark, restaurants(spark, data_dir), target, only_missing=True).cleaned


def _clean_sql(only_missing: bool) -> str:
    extra = "AND s2.rating = 0" if only_missing else ""
    return f"""
WITH s1 AS (SELECT name, online_order, book_table, rating, votes, location, rest_type,
      CASE WHEN rating = 0 AND votes = 0 AND dish_liked = 'NA' THEN '{UNTRIED}' ELSE dish_liked END AS dish_liked,
      cuisines, approx_cost, type FROM restaurants),
s2 AS (SELECT * REPLACE (CASE WHEN dish_liked = 'NA' THEN '{UNLIKED}' ELSE dish_liked END AS dish_liked) FROM s1),
m AS (SELECT location, rest_type, {_rounded_mean_sql('rating')} AS AvgRating FROM s2
      WHERE rating <> 0 AND votes <> 0 AND dish_liked IS NOT NULL GROUP BY location, rest_type),
s3 AS (SELECT s2.* REPLACE (CASE WHEN m.AvgRating IS NOT NULL AND s2.votes <> 0 AND s2.dish_liked IS NOT NULL
        AND s2.dish_liked <> 'NA' {extra} THEN CAST(m.AvgRating AS DECIMAL(4,2)) ELSE s2.rating END AS rating)
      FROM s2 LEFT JOIN m ON s2.location = m.location AND s2.rest_type = m.rest_type),
s4 AS (SELECT * REPLACE (CASE WHEN votes = 0 THEN CAST(0 AS DECIMAL(4,2)) ELSE rating END AS rating) FROM s3),
s5 AS (SELECT * REPLACE (CASE WHEN type = 'NA' THEN
        CASE WHEN strpos(rest_type, ',') > 0 THEN substr(rest_type, 1, strpos(rest_type, ',') - 1) ELSE rest_type END
        ELSE type END AS type) FROM s4)
SELECT name, online_order, book_table, rating, votes, location, rest_type, dish_liked, cuisines, approx_cost,
  CASE WHEN type = 'Cafes' THEN 'Cafe' WHEN type IN ('Fine Dining', 'Casual Dining') THEN 'Dine-out'
       WHEN type IN ('Sweet Shop', 'Desserts') THEN 'Dessert Parlor' ELSE type END AS type
FROM s5
"""


CLEAN_RESTAURANTS_SQL = _clean_sql(False)
CLEAN_RESTAURANTS_MISSING_ONLY_SQL = _clean_sql(True)

# ---------------------------------------------------------------- profiles and previews


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the stored restaurants table in schema order (reads only the schema)."""
    return profiling.list_columns(spark, restaurants(spark, data_dir))


LIST_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name FROM information_schema.columns
WHERE table_name = 'restaurants'
"""


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of '' per text column and of 0 per numeric column, all but the row number."""
    return profiling.blank_profile(restaurants(spark, data_dir), exclude=[ROW_NUMBER], zero_is_blank=True)


BLANK_PROFILE_SQL = """
SELECT count_if(name = '')::BIGINT AS name, count_if(online_order = '')::BIGINT AS online_order,
  count_if(book_table = '')::BIGINT AS book_table, count_if(rating = 0)::BIGINT AS rating,
  count_if(votes = 0)::BIGINT AS votes, count_if(location = '')::BIGINT AS location,
  count_if(rest_type = '')::BIGINT AS rest_type, count_if(dish_liked = '')::BIGINT AS dish_liked,
  count_if(cuisines = '')::BIGINT AS cuisines, count_if(approx_cost = 0)::BIGINT AS approx_cost,
  count_if(type = '')::BIGINT AS type
FROM restaurants
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, counts of NULL, '', 'NA' and 0."""
    return profiling.missing_value_profile(restaurants(spark, data_dir))


def _missing_sql() -> str:
    parts = []
    for i, f in enumerate(RESTAURANTS.fields):
        c = f.name
        if profiling.is_numeric(f.dataType):
            e, n, z = "NULL::BIGINT", "NULL::BIGINT", f"count_if({c} = 0)::BIGINT"
        else:
            e, n, z = f"count_if({c} = '')::BIGINT", f"count_if({c} = 'NA')::BIGINT", "NULL::BIGINT"
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, count_if({c} IS NULL)::BIGINT AS nulls, "
            f"{e} AS empties, {n} AS na, {z} AS zeros FROM restaurants"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def new_restaurants_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the untried-dish rule will relabel."""
    return restaurants(spark, data_dir).where(untried_rule())


NEW_RESTAURANTS_PREVIEW_SQL = "SELECT * FROM restaurants WHERE rating = 0 AND votes = 0 AND dish_liked = 'NA'"


def unvoted_rated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying a rating without votes: those the zeroing rule changes."""
    return restaurants(spark, data_dir).where((F.col("votes") == 0) & (F.col("rating") != 0))


UNVOTED_RATED_PREVIEW_SQL = "SELECT * FROM restaurants WHERE votes = 0 AND rating <> 0"


def type_fill_candidates(df: DataFrame) -> DataFrame:
    return df.where(F.col("type") == F.lit("NA")).select(
        ROW_NUMBER, "type", "rest_type", before_first("rest_type", ",").alias("first_style")
    )


def type_fill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with type 'NA' and the style that would replace it."""
    return type_fill_candidates(restaurants(spark, data_dir))


_FIRST_STYLE_SQL = (
    "CASE WHEN strpos(rest_type, ',') > 0 THEN substr(rest_type, 1, strpos(rest_type, ',') - 1) ELSE rest_type END"
)
TYPE_FILL_PREVIEW_SQL = f"SELECT a, type, rest_type, {_FIRST_STYLE_SQL} AS first_style FROM restaurants WHERE type = 'NA'"

# ---------------------------------------------------------------- single rules as queries


def label_untried_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing; unrated, unvoted ones whose dish is 'NA' are marked as having no dishes tried."""
    return label_untried(restaurants(spark, data_dir))


LABEL_UNTRIED_DISHES_SQL = f"""
SELECT * REPLACE (CASE WHEN rating = 0 AND votes = 0 AND dish_liked = 'NA' THEN '{UNTRIED}' ELSE dish_liked END
  AS dish_liked) FROM restaurants
"""


def label_unliked_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing; a dish value of exactly 'NA' becomes the no-dishes-liked label."""
    return label_unliked(restaurants(spark, data_dir))


LABEL_UNLIKED_DISHES_SQL = f"""
SELECT * REPLACE (CASE WHEN dish_liked = 'NA' THEN '{UNLIKED}' ELSE dish_liked END AS dish_liked) FROM restaurants
"""


def group_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded donor mean rating per (location, rest_type); location descending, style ascending."""
    return donor_means(restaurants(spark, data_dir)).orderBy(F.col("location").desc(), F.col("rest_type").asc())


GROUP_RATING_MEANS_SQL = f"""
SELECT location, rest_type, {_rounded_mean_sql('rating')} AS AvgRating FROM restaurants
WHERE rating <> 0 AND votes <> 0 AND dish_liked IS NOT NULL GROUP BY location, rest_type
"""


def impute_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voted listings with known dishes take their group's donor mean, as originally written."""
    return impute(restaurants(spark, data_dir), only_missing=False)


IMPUTE_RATING_SQL = f"""
WITH m AS (SELECT location, rest_type, {_rounded_mean_sql('rating')} AS AvgRating FROM restaurants
           WHERE rating <> 0 AND votes <> 0 AND dish_liked IS NOT NULL GROUP BY location, rest_type)
SELECT r.* REPLACE (CASE WHEN m.AvgRating IS NOT NULL AND r.votes <> 0 AND r.dish_liked IS NOT NULL
  AND r.dish_liked <> 'NA' THEN CAST(m.AvgRating AS DECIMAL(4,2)) ELSE r.rating END AS rating)
FROM restaurants r LEFT JOIN m ON r.location = m.location AND r.rest_type = m.rest_type
"""


def zero_unvoted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing; those without votes get rating 0.00."""
    return zero_unvoted(restaurants(spark, data_dir))


ZERO_UNVOTED_RATING_SQL = """
SELECT * REPLACE (CASE WHEN votes = 0 THEN CAST(0 AS DECIMAL(4,2)) ELSE rating END AS rating) FROM restaurants
"""


def fill_type_from_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing; type 'NA' takes the first style listed in rest_type (untrimmed)."""
    return fill_type(restaurants(spark, data_dir))


FILL_TYPE_FROM_STYLE_SQL = f"""
SELECT * REPLACE (CASE WHEN type = 'NA' THEN {_FIRST_STYLE_SQL} ELSE type END AS type) FROM restaurants
"""


def recode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its type mapped onto the merged labels; other values pass through."""
    return recode_types(restaurants(spark, data_dir))


RECODE_TYPE_SQL = """
SELECT * REPLACE (CASE WHEN type = 'Cafes' THEN 'Cafe' WHEN type IN ('Fine Dining', 'Casual Dining') THEN 'Dine-out'
  WHEN type IN ('Sweet Shop', 'Desserts') THEN 'Dessert Parlor' ELSE type END AS type) FROM restaurants
"""


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct types after filling 'NA' from the style, with listing counts; NULL first."""
    filled = fill_type(restaurants(spark, data_dir))
    return filled.groupBy("type").agg(F.count(F.lit(1)).alias("listings")).orderBy(F.col("type").asc_nulls_first())


DISTINCT_TYPES_SQL = f"""
SELECT CASE WHEN type = 'NA' THEN {_FIRST_STYLE_SQL} ELSE type END AS type, count(*)::BIGINT AS listings
FROM restaurants GROUP BY 1
"""

# ---------------------------------------------------------------- analyses


def top_dishes_per_location(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most liked dishes per area, counted over listings.

    Dishes are exploded per row (trimmed, distinct within the row), counted by a
    partial aggregation, and only the aggregated (location, dish) rows are ranked.
    """
    df = restaurants(spark, data_dir).select("location", "dish_liked")
    liked = df.where(F.col("dish_liked").isNotNull() & (F.col("dish_liked") != F.lit("NA")))
    pieces = liked.select("location", F.explode(split_items("dish_liked", ",", trim=True)).alias("dish"))
    counts = pieces.groupBy("location", "dish").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("location").orderBy(F.col("listings").desc(), F.col("dish").asc())
    ranked = counts.withColumn("dish_rank", F.row_number().over(w)).where(F.col("dish_rank") <= k)
    return ranked.withColumn("dish_rank", F.col("dish_rank").cast("int"))


TOP_DISHES_PER_LOCATION_SQL = """
WITH p AS (SELECT DISTINCT rid, location, trim(d) AS dish FROM (
    SELECT row_number() OVER () AS rid, location, unnest(string_split(dish_liked, ',')) AS d FROM restaurants
    WHERE dish_liked IS NOT NULL AND dish_liked <> 'NA') WHERE trim(d) <> ''),
c AS (SELECT location, dish, count(*)::BIGINT AS listings FROM p GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY listings DESC, dish) AS INTEGER) AS dish_rank
      FROM c)
SELECT * FROM r WHERE dish_rank <= 5
"""


def cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, distinct outlets (name, location) and mean cost per cuisine.

    Exploded rows are first reduced per (cuisine, name, location), so counting
    outlets is a count of reduced rows rather than a distinct over raw rows.
    """
    df = restaurants(spark, data_dir).select("name", "location", "cuisines", "approx_cost")
    pieces = df.select(
        "name", "location", "approx_cost", F.explode(split_items("cuisines", ",", trim=True)).alias("cuisine")
    )
    per_outlet = pieces.groupBy("cuisine", "name", "location").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("approx_cost").alias("__cost")
    )
    g = per_outlet.groupBy("cuisine").agg(
        F.sum("__n").alias("listings"), F.count(F.lit(1)).alias("outlets"), F.sum("__cost").alias("__cost")
    )
    return g.select("cuisine", "listings", "outlets", (F.col("__cost").cast("double") / F.col("listings")).alias("avg_cost"))


CUISINE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT rid, name, location, approx_cost, trim(c) AS cuisine FROM (
    SELECT row_number() OVER () AS rid, name, location, approx_cost, unnest(string_split(cuisines, ',')) AS c
    FROM restaurants WHERE cuisines IS NOT NULL) WHERE trim(c) <> '')
SELECT cuisine, count(*)::BIGINT AS listings, count(DISTINCT (name, location))::BIGINT AS outlets,
  CAST(sum(approx_cost) AS DOUBLE) / count(*) AS avg_cost
FROM p GROUP BY cuisine
"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating another in every column but the row number, with copies and the first row number."""
    df = restaurants(spark, data_dir)
    g = df.groupBy(*CLEANED_COLUMNS).agg(F.min(ROW_NUMBER).alias("first_a"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("first_a", *CLEANED_COLUMNS, "copies")


DUPLICATE_LISTINGS_SQL = f"""
SELECT min(a) AS first_a, {', '.join(CLEANED_COLUMNS)}, count(*)::BIGINT AS copies FROM restaurants
GROUP BY ALL HAVING count(*) >= 2
"""


def cost_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean cost and mean rating of rated rows per cleaned listing type."""
    cleaned = clean(restaurants(spark, data_dir))
    g = cleaned.groupBy("type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("approx_cost").alias("__cost"),
        F.count_if(F.col("rating") != 0).alias("rated"),
        F.sum(F.when(F.col("rating") != 0, F.col("rating"))).alias("__rsum"),
    )
    return g.select(
        "type",
        "listings",
        (F.col("__cost").cast("double") / F.col("listings")).alias("avg_cost"),
        "rated",
        F.try_divide(F.col("__rsum").cast("double"), F.col("rated").cast("double")).alias("avg_rating"),
    )


COST_BY_TYPE_SQL = f"""
WITH c AS ({CLEAN_RESTAURANTS_SQL})
SELECT type, count(*)::BIGINT AS listings, CAST(sum(approx_cost) AS DOUBLE) / count(*) AS avg_cost,
  count_if(rating <> 0)::BIGINT AS rated,
  CASE WHEN count_if(rating <> 0) = 0 THEN NULL
       ELSE CAST(sum(CASE WHEN rating <> 0 THEN rating END) AS DOUBLE) / count_if(rating <> 0) END AS avg_rating
FROM c GROUP BY type
"""


def online_order_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, mean rating with and without online ordering, over rated and voted rows."""
    df = restaurants(spark, data_dir).where((F.col("rating") != 0) & (F.col("votes") != 0))
    on, off = F.col("online_order") == "Yes", F.col("online_order") == "No"
    g = df.groupBy("location").agg(
        F.sum(F.when(on, F.col("rating"))).alias("__on_s"),
        F.count_if(on).alias("online_rows"),
        F.sum(F.when(off, F.col("rating"))).alias("__off_s"),
        F.count_if(off).alias("offline_rows"),
    )
    g = g.where((F.col("online_rows") > 0) & (F.col("offline_rows") > 0))
    a_on = F.col("__on_s").cast("double") / F.col("online_rows")
    a_off = F.col("__off_s").cast("double") / F.col("offline_rows")
    return g.select(
        "location", a_on.alias("avg_online"), a_off.alias("avg_offline"), (a_on - a_off).alias("gap"),
        "online_rows", "offline_rows",
    )


ONLINE_ORDER_RATING_GAP_SQL = """
WITH g AS (SELECT location,
    CAST(sum(CASE WHEN online_order = 'Yes' THEN rating END) AS DOUBLE) / count_if(online_order = 'Yes') AS avg_online,
    CAST(sum(CASE WHEN online_order = 'No' THEN rating END) AS DOUBLE) / count_if(online_order = 'No') AS avg_offline,
    count_if(online_order = 'Yes')::BIGINT AS online_rows, count_if(online_order = 'No')::BIGINT AS offline_rows
  FROM restaurants WHERE rating <> 0 AND votes <> 0 GROUP BY location)
SELECT location, avg_online, avg_offline, avg_online - avg_offline AS gap, online_rows, offline_rows
FROM g WHERE online_rows > 0 AND offline_rows > 0
"""


def restaurant_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outlet (name and area) with everything its listings say.

    Figures come from the listing with most votes, then highest rating, then smallest row
    number. Lists hold distinct values in binary order, without the spellings of missing.
    """

    def listed(column: str, split: bool = True) -> Column:
        found = F.transform(F.split(column, ","), lambda x: F.trim(x)) if split else F.array(column)
        return F.filter(found, lambda x: x.isNotNull() & ~x.isin("", "NA"))

    def together(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)

    best = F.max(F.struct("votes", "rating", -F.col("a"), "approx_cost")).alias("best")
    yes = [F.when(F.max((F.col(c) == "Yes").cast("int")) == 1, "Yes").otherwise("No").alias(c) for c in ("online_order", "book_table")]
    lists = {"types": listed("type", split=False), "styles": listed("rest_type"), "dishes": listed("dish_liked"), "cuisines": listed("cuisines")}
    outlets = restaurants(spark, data_dir).withColumns(lists).groupBy("name", "location")
    merged = outlets.agg(F.count("*").alias("listings"), best, *yes, *[together(c) for c in lists])
    return merged.select(
        "name", "location", "listings", "best.rating", "best.votes", "best.approx_cost", "online_order", "book_table", *lists
    )


RESTAURANT_OUTLETS_SQL = """
WITH pieces AS (
  SELECT name, location, 'types' AS list, type AS piece FROM restaurants
  UNION SELECT name, location, 'styles', trim(unnest(string_split(rest_type, ',')), ' ') FROM restaurants
  UNION SELECT name, location, 'dishes', trim(unnest(string_split(dish_liked, ',')), ' ') FROM restaurants
  UNION SELECT name, location, 'cuisines', trim(unnest(string_split(cuisines, ',')), ' ') FROM restaurants
), lists AS (
  SELECT name, location, list, list(piece ORDER BY piece) AS found FROM pieces
  WHERE piece NOT IN ('', 'NA') GROUP BY ALL
), best AS (
  SELECT *, count(*) OVER w AS listings, bool_or(online_order = 'Yes') OVER w AS online, bool_or(book_table = 'Yes') OVER w AS booked
  FROM restaurants WINDOW w AS (PARTITION BY name, location)
  QUALIFY row_number() OVER (PARTITION BY name, location ORDER BY votes DESC, rating DESC, a) = 1
)
SELECT b.name, b.location, b.listings, b.rating, b.votes, b.approx_cost,
  CASE WHEN online THEN 'Yes' ELSE 'No' END AS online_order, CASE WHEN booked THEN 'Yes' ELSE 'No' END AS book_table,
  coalesce(t.found, []) AS types, coalesce(s.found, []) AS styles, coalesce(d.found, []) AS dishes, coalesce(c.found, []) AS cuisines
FROM best b
LEFT JOIN lists t ON (t.name, t.location, t.list) = (b.name, b.location, 'types')
LEFT JOIN lists s ON (s.name, s.location, s.list) = (b.name, b.location, 'styles')
LEFT JOIN lists d ON (d.name, d.location, d.list) = (b.name, b.location, 'dishes')
LEFT JOIN lists c ON (c.name, c.location, c.list) = (b.name, b.location, 'cuisines')
"""
