"""App-store analyses over the ``apps`` table.

Means of ratings are exact and rounded once, halves away from zero, from integer
sums and counts (:func:`rounded_mean`), so that ranking on a rounded mean gives the
same ties on every engine. Rankings run on aggregated rows only.

Each query has a DuckDB statement beside it (``*_SQL``) over a view named ``apps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_ratio, rounded_mean
from tablewright.functions.text import after_first, before_first, count_occurrences, split_items
from tablewright.operators.grouping import share_of_total
from tablewright.operators.ranking import best_per_group, top_k
from tablewright.sources.tables import APPS, apps

CATEGORY = "Category"
RATING = "Rating"

# DuckDB form of an exact mean of a decimal(4,2) column rounded to 2 places, halves away from zero.
_ROUNDED_MEAN_SQL = (
    "CAST(CAST(sign(sum(Rating * 100)::HUGEINT) * ((2 * abs(sum(Rating * 100)::HUGEINT) + count(Rating)) "
    "// (2 * count(Rating))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2))"
)


def category_mean_rating(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded mean rating per group, as ``AvgRating`` decimal(8,2)."""
    return df.groupBy(*keys).agg(rounded_mean(RATING, 2, 2, 8).alias("AvgRating"))


def top_rated_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` categories with the highest rounded mean rating over all rows (unrated included)."""
    return top_k(category_mean_rating(apps(spark, data_dir), [CATEGORY]), "AvgRating", k, [CATEGORY])


TOP_RATED_CATEGORIES_SQL = f"""
SELECT Category, {_ROUNDED_MEAN_SQL} AS AvgRating FROM apps GROUP BY Category
ORDER BY AvgRating DESC, Category LIMIT 5
"""


def top_rated_free_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` categories with the highest rounded mean rating of free apps, with their row counts."""
    free = apps(spark, data_dir).where(F.col("Type") == "Free")
    g = free.groupBy(CATEGORY).agg(
        rounded_mean(RATING, 2, 2, 8).alias("AvgRating"), F.count(F.lit(1)).alias("apps")
    )
    return top_k(g, "AvgRating", k, [CATEGORY])


TOP_RATED_FREE_CATEGORIES_SQL = f"""
SELECT Category, {_ROUNDED_MEAN_SQL} AS AvgRating, count(*)::BIGINT AS apps FROM apps WHERE Type = 'Free'
GROUP BY Category ORDER BY AvgRating DESC, Category LIMIT 5
"""


def top_revenue_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` categories with the largest exact ``sum(Installs * Price)`` over paid apps."""
    paid = apps(spark, data_dir).where(F.col("Type") == "Paid")
    g = paid.groupBy(CATEGORY).agg(
        F.sum(F.col("Installs").cast("decimal(10,0)") * F.col("Price")).cast("decimal(38,2)").alias("TotalRevenue")
    )
    return top_k(g, "TotalRevenue", k, [CATEGORY])


TOP_REVENUE_CATEGORIES_SQL = """
SELECT Category, CAST(sum(CAST(Installs AS DECIMAL(10,0)) * Price) AS DECIMAL(38,2)) AS TotalRevenue
FROM apps WHERE Type = 'Paid' GROUP BY Category ORDER BY TotalRevenue DESC, Category LIMIT 3
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category and ``round(count / total, 2) * 100``, largest first.

    The total is a scalar subquery over the same scan; Spark merges it with the
    grouped aggregate's input, and the shares are whole percents.
    """
    g = share_of_total(apps(spark, data_dir), [CATEGORY], "AvgCnt")
    share = (round_ratio(F.col("AvgCnt"), F.col("__total"), 0, 2) * 100).cast("decimal(10,2)")
    return g.select(CATEGORY, "AvgCnt", share.alias("AvgMraketShare")).orderBy(
        F.col("AvgCnt").desc(), CATEGORY
    )


CATEGORY_SHARE_SQL = """
WITH n AS (SELECT count(*)::HUGEINT AS n FROM apps),
g AS (SELECT Category, count(*)::HUGEINT AS c FROM apps GROUP BY Category)
SELECT Category, c::BIGINT AS AvgCnt,
  CAST(CAST(((2 * c * 100 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 * 100 AS DECIMAL(10,2)) AS AvgMraketShare
FROM g, n
"""


def best_type_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the ``Type`` values with the highest rounded mean rating, ties kept."""
    means = category_mean_rating(apps(spark, data_dir), [CATEGORY, "Type"])
    return best_per_group(means, [CATEGORY], "AvgRating").select(CATEGORY, "Type", "AvgRating")


BEST_TYPE_PER_CATEGORY_SQL = f"""
WITH m AS (SELECT Category, Type, {_ROUNDED_MEAN_SQL} AS AvgRating FROM apps GROUP BY Category, Type)
SELECT Category, Type, AvgRating FROM m
WHERE AvgRating = (SELECT max(AvgRating) FROM m b WHERE b.Category = m.Category)
"""


def max_genre_delimiters(spark: SparkSession, data_dir: str, sep: str = ";") -> DataFrame:
    """The largest number of ``sep`` separators in any ``Genres`` value (0 when none)."""
    df = apps(spark, data_dir)
    return df.agg(F.coalesce(F.max(count_occurrences("Genres", sep)), F.lit(0)).alias("max_semicolon_count"))


MAX_GENRE_DELIMITERS_SQL = """
SELECT CAST(coalesce(max(length(Genres) - length(replace(Genres, ';', ''))), 0) AS INTEGER) AS max_semicolon_count
FROM apps
"""


def split_once(df: DataFrame, col: str, sep: str, names: tuple[str, str]) -> DataFrame:
    """Add two columns: the text before the first ``sep`` and the text after it.

    No trimming; the second part keeps later separators and is '' when ``sep`` is
    absent, so ``first + sep + second`` rebuilds any value that contains ``sep``.
    """
    return df.withColumns({names[0]: before_first(col, sep), names[1]: after_first(col, sep)})


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app row with ``Genres`` split at its first ';' into ``Genres_1`` and ``Genres_2``."""
    return split_once(apps(spark, data_dir), "Genres", ";", ("Genres_1", "Genres_2"))


SPLIT_GENRES_SQL = """
SELECT *,
  CASE WHEN strpos(Genres, ';') > 0 THEN substr(Genres, 1, strpos(Genres, ';') - 1) ELSE Genres END AS Genres_1,
  CASE WHEN strpos(Genres, ';') > 0 THEN substr(Genres, strpos(Genres, ';') + 1) ELSE '' END AS Genres_2
FROM apps
"""


def rows_below_group_mean(df: DataFrame, category: str) -> DataFrame:
    """Rows of ``category`` rated strictly below the category's rounded mean rating.

    ``category`` is bound as a literal value, never spliced into SQL text. Because
    one category is selected first, its mean is a global aggregate of the filtered
    rows (a scalar subquery), with no shuffle by key.
    """
    chosen = df.where(F.col(CATEGORY) == F.lit(category))
    mean = chosen.select(rounded_mean(RATING, 2, 2, 8)).scalar()
    return chosen.withColumn("AvgCatRating", mean).where(F.col(RATING) < F.col("AvgCatRating"))


def below_category_mean(spark: SparkSession, data_dir: str, category: str = "FINANCE") -> DataFrame:
    """Named report: apps of ``category`` rated below that category's rounded mean rating."""
    return rows_below_group_mean(apps(spark, data_dir), category)


# The same report as Spark SQL for SQL users: the category is a named parameter marker,
# bound by ``spark.sql(..., args=...)``, and the exact rounded mean is built from an
# integer sum and count (halves away from zero).
CATEGORY_REPORT_SPARK_SQL = """
WITH chosen AS (SELECT * FROM {apps} WHERE Category = :category),
total AS (SELECT CAST(sum(CAST(Rating * 100 AS BIGINT)) AS DECIMAL(38,0)) AS s, count(Rating) AS n FROM chosen),
mean AS (SELECT CAST((sign(s) * ((2 * abs(s) + n) div (2 * n))) / 100 AS DECIMAL(8,2)) AS AvgCatRating
         FROM total WHERE n > 0)
SELECT *, (SELECT AvgCatRating FROM mean) AS AvgCatRating FROM chosen
WHERE Rating < (SELECT AvgCatRating FROM mean)
"""


def category_report_sql(spark: SparkSession, data_dir: str, category: str = "FINANCE") -> DataFrame:
    """:func:`below_category_mean` through Spark SQL with the category bound as a parameter."""
    return spark.sql(CATEGORY_REPORT_SPARK_SQL, args={"category": category}, apps=apps(spark, data_dir))


def register_category_report(spark: SparkSession, data_dir: str, name: str = "category_report") -> None:
    """Let SQL users call the report by name: ``SELECT * FROM category_report('FINANCE')``.

    Makes a temporary table function and the view ``<name>_apps`` that it reads.
    """
    view = f"{name}_apps"
    apps(spark, data_dir).createOrReplaceTempView(view)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in APPS)
    body = CATEGORY_REPORT_SPARK_SQL.format(apps=view).replace(":category", f"{name}.category")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(category STRING) "
        f"RETURNS TABLE ({columns}, AvgCatRating DECIMAL(8,2)) RETURN {body}"
    )


BELOW_CATEGORY_MEAN_SQL = f"""
WITH m AS (SELECT {_ROUNDED_MEAN_SQL} AS AvgCatRating FROM apps WHERE Category = 'FINANCE')
SELECT apps.*, m.AvgCatRating FROM apps, m WHERE Category = 'FINANCE' AND Rating < m.AvgCatRating
"""


def genre_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows listing each individual genre, and rows listing it first.

    Each row is exploded into its distinct non-empty genres (untrimmed); the counts
    are then an ordinary partial aggregation by genre.
    """
    df = apps(spark, data_dir).select("Genres")
    pieces = df.select(
        F.explode(split_items("Genres", ";", trim=False)).alias("genre"),
        before_first("Genres", ";").alias("__first"),
    )
    return pieces.groupBy("genre").agg(
        F.count(F.lit(1)).alias("apps"), F.count_if(F.col("genre") == F.col("__first")).alias("primary_apps")
    )


GENRE_APP_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT rid, g AS genre, first FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(Genres, ';')) AS g,
      CASE WHEN strpos(Genres, ';') > 0 THEN substr(Genres, 1, strpos(Genres, ';') - 1) ELSE Genres END AS first
    FROM apps) WHERE g <> '')
SELECT genre, count(*)::BIGINT AS apps, count_if(genre = first)::BIGINT AS primary_apps FROM p GROUP BY genre
"""


def duplicate_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App names on more than one row: rows, distinct full rows, categories and prices.

    Rows are first collapsed to distinct full rows with their multiplicity, so the
    per-name distinct counts work on already reduced input.
    """
    df = apps(spark, data_dir)
    full = df.groupBy(*APPS.fieldNames()).agg(F.count(F.lit(1)).alias("__n"))
    g = full.groupBy("App").agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(CATEGORY).alias("categories"),
        F.count_distinct("Price").alias("prices"),
    )
    return g.where(F.col("rows") >= 2)


DUPLICATE_APPS_SQL = """
SELECT App, count(*)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM apps b WHERE b.App = a.App))::BIGINT AS distinct_rows,
  count(DISTINCT Category)::BIGINT AS categories, count(DISTINCT Price)::BIGINT AS prices
FROM apps a GROUP BY App HAVING count(*) >= 2
"""
