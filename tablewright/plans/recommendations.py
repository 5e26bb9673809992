"""Recommending similar apps by the genres they share.

Apps with the same set of genres have the same candidates in the same order, apart from
themselves. So sets of genres are compared, not apps. Each set puts forward only its best
rated apps, and every app takes the list of its set without itself. The work grows with the
number of apps, and with the pairs of different genre sets that share a genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import apps


def apps_with_genres(listings: DataFrame) -> DataFrame:
    """One row per app name: its sorted distinct ``genres`` over all rows, best rating and most reviews.

    Rows without a name, and apps without a genre, are left out.
    """
    pieces = F.split(F.array_join(F.collect_set("Genres"), ";"), ";")
    genres = F.array_sort(F.array_distinct(F.filter(pieces, lambda g: g != "")))
    named = listings.where(F.col("App").isNotNull()).groupBy("App")
    return named.agg(genres.alias("genres"), F.max("Rating").alias("Rating"), F.max("Reviews").alias("Reviews")).where(F.size("genres") > 0)


def recommend_apps(listings: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` other apps for each app, by share of common genres, rating, reviews and name."""
    named = apps_with_genres(listings)
    best_first = [F.desc_nulls_last("Rating"), F.desc_nulls_last("Reviews"), F.asc("App")]
    # one more than asked for, as an app may be on its own list
    place = F.row_number().over(Window.partitionBy("genres").orderBy(*best_first))
    leaders = named.withColumn("place", place).where(F.col("place") <= most + 1).drop("place")

    member = named.select("genres").distinct().select("genres", F.explode("genres").alias("genre"))
    pairs = member.withColumnRenamed("genres", "own").join(member, "genre").groupBy("own", "genres").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.size("own") + F.size("genres") - F.col("shared"))
    candidates = pairs.select("own", "genres", similarity.alias("similarity")).join(leaders, "genres")
    place = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("similarity"), *best_first))
    listed = candidates.withColumn("place", place).where(F.col("place") <= most + 1)
    lists = listed.groupBy(F.col("own").alias("genres")).agg(F.array_sort(F.collect_list(F.struct("place", "App", "similarity", "Rating"))).alias("similar"))

    others = F.slice(F.filter("similar", lambda x: x["App"] != F.col("App")), 1, most)
    ranked = named.select("App", "genres").join(lists, "genres").select("App", F.posexplode(others).alias("at", "other"))
    return ranked.select(
        "App", (F.col("at") + 1).alias("rec_rank"), F.col("other.App").alias("similar_app"), "other.similarity", F.col("other.Rating").alias("similar_rating")
    )


def app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five apps most like each app by genre, best rated first."""
    return recommend_apps(apps(spark, data_dir))


APP_RECOMMENDATIONS_SQL = """
WITH a AS (SELECT App, max(Rating) AS rating, max(Reviews) AS reviews FROM apps GROUP BY App),
g AS (SELECT DISTINCT App, genre FROM (SELECT App, unnest(string_split(Genres, ';')) AS genre FROM (SELECT DISTINCT App, Genres FROM apps))
      WHERE genre <> ''),
n AS (SELECT App, count(*) AS genres FROM g GROUP BY App),
p AS (SELECT x.App, y.App AS similar_app, count(*) AS shared FROM g x JOIN g y ON x.genre = y.genre AND x.App <> y.App GROUP BY ALL),
s AS (SELECT p.App, similar_app, shared / (n.genres + m.genres - shared) AS similarity, rating, reviews
      FROM p JOIN n ON n.App = p.App JOIN n m ON m.App = similar_app JOIN a ON a.App = similar_app)
SELECT App, row_number() OVER (PARTITION BY App ORDER BY similarity DESC, rating DESC NULLS LAST, reviews DESC NULLS LAST, similar_app)::INT AS rec_rank,
  similar_app, similarity, rating AS similar_rating
FROM s QUALIFY rec_rank <= 5
"""
