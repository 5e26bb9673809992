"""Pay analyses over the ``salaries`` table.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
work is expressed with DataFrame operators only: filters and projections reach the
Parquet scan, every aggregate is partial (map-side) before its shuffle, and ranking
happens after aggregation, so a location or title holding a large share of the rows
never lands whole in one task.

Each query has a DuckDB statement beside it (``*_SQL``) stating the same result over
a view named ``salaries``; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import mean_order, percent, round_ratio
from tablewright.operators.grouping import compare_to_group_mean, conditional_share
from tablewright.operators.ranking import best_per_group, dense_rank_within, top_k
from tablewright.operators.trends import growth_streak, latest_period, period_means, sustained_growth
from tablewright.operators.updates import update_from
from tablewright.session import run_dir
from tablewright.sources.tables import SALARIES, salaries

PAY = "salary_in_usd"
LOCATION = "company_location"
TITLE = "job_title"
YEAR = "work_year"
LEVEL = "experience_level"

# The as-of date pinned in place of today's date for the as-of growth report.
DEFAULT_AS_OF = dt.date(2024, 6, 30)


def remote_manager_locations(
    spark: SparkSession, data_dir: str, title: str = "Manager", min_pay: int = 90000
) -> DataFrame:
    """Distinct locations paying over ``min_pay`` for fully remote work whose title contains ``title``.

    The substring test is case-sensitive; ``contains`` is pushed to the Parquet scan.
    """
    df = salaries(spark, data_dir)
    return (
        df.where((F.col(PAY) > min_pay) & (F.col("remote_ratio") == 100) & F.col(TITLE).contains(title))
        .select(LOCATION)
        .distinct()
    )


REMOTE_MANAGER_LOCATIONS_SQL = """
SELECT DISTINCT company_location FROM salaries
WHERE salary_in_usd > 90000 AND remote_ratio = 100 AND strpos(job_title, 'Manager') > 0
"""


def top_entry_level_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` locations with most entry-level rows at large companies; ties by location."""
    df = salaries(spark, data_dir)
    counts = (
        df.where((F.col(LEVEL) == "EN") & (F.col("company_size") == "L"))
        .groupBy(LOCATION)
        .agg(F.count(F.lit(1)).alias("TotalFreshers"))
    )
    return top_k(counts, "TotalFreshers", k, [LOCATION])


TOP_ENTRY_LEVEL_LOCATIONS_SQL = """
SELECT company_location, count(*)::BIGINT AS TotalFreshers FROM salaries
WHERE experience_level = 'EN' AND company_size = 'L'
GROUP BY company_location ORDER BY TotalFreshers DESC, company_location LIMIT 5
"""


def high_pay_remote_share(spark: SparkSession, data_dir: str, min_pay: int = 100000) -> DataFrame:
    """Percentage of fully remote rows among rows paid over ``min_pay``: one row, one pass."""
    df = salaries(spark, data_dir)
    return conditional_share(df, F.col("remote_ratio") == 100, F.col(PAY) > min_pay, "HighPayingPositions")


HIGH_PAY_REMOTE_SHARE_SQL = """
SELECT CASE WHEN count_if(salary_in_usd > 100000) = 0 THEN NULL ELSE
  CAST(count_if(salary_in_usd > 100000 AND remote_ratio = 100) AS DOUBLE) * 100.0
  / CAST(count_if(salary_in_usd > 100000) AS DOUBLE) END AS HighPayingPositions
FROM salaries
"""


def entry_pay_vs_title_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-level rows paid at or above the entry-level mean of their title, repeats kept.

    The comparison is exact: ``pay * count >= sum`` in integers, never a rounded mean.
    """
    en = salaries(spark, data_dir).where(F.col(LEVEL) == "EN").select(LOCATION, TITLE, PAY)
    kept = compare_to_group_mean(en, [TITLE], PAY, lambda scaled, total: scaled >= total)
    return kept.select(LOCATION, TITLE, F.col(TITLE).alias("market_job_title"))


ENTRY_PAY_VS_TITLE_MEAN_SQL = """
WITH en AS (SELECT * FROM salaries WHERE experience_level = 'EN'),
m AS (SELECT job_title, sum(salary_in_usd) AS s, count(*) AS n FROM en GROUP BY job_title)
SELECT en.company_location, en.job_title, m.job_title AS market_job_title
FROM en JOIN m ON en.job_title = m.job_title
WHERE CAST(en.salary_in_usd AS HUGEINT) * m.n >= m.s
"""


def best_location_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the locations with the highest mean pay, ties kept."""
    df = salaries(spark, data_dir)
    means = df.groupBy(LOCATION, TITLE).agg(mean_order(F.sum(PAY), F.count(PAY)).alias("__mean"))
    return best_per_group(means, [TITLE], "__mean").select(LOCATION, TITLE)


BEST_LOCATION_PER_TITLE_SQL = """
WITH m AS (SELECT company_location, job_title, avg(salary_in_usd) AS a FROM salaries
           GROUP BY company_location, job_title),
b AS (SELECT job_title, max(a) AS best FROM m GROUP BY job_title)
SELECT m.company_location, m.job_title FROM m JOIN b ON m.job_title = b.job_title AND m.a = b.best
"""

GROWTH_LABELS = ("2022YR", "2023YR", "2024YR")


def sustained_growth_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose mean pay never fell over the table's latest three years (flat counts)."""
    df = salaries(spark, data_dir).select(LOCATION, YEAR, PAY)
    return sustained_growth(df, [LOCATION], YEAR, PAY, GROWTH_LABELS).select(LOCATION, *GROWTH_LABELS)


SUSTAINED_GROWTH_SQL = """
WITH m AS (SELECT max(work_year) AS m FROM salaries),
p AS (SELECT company_location,
        avg(CASE WHEN work_year = m.m - 2 THEN salary_in_usd END) AS "2022YR",
        avg(CASE WHEN work_year = m.m - 1 THEN salary_in_usd END) AS "2023YR",
        avg(CASE WHEN work_year = m.m THEN salary_in_usd END) AS "2024YR"
      FROM salaries, m GROUP BY company_location)
SELECT * FROM p WHERE "2022YR" IS NOT NULL AND "2023YR" IS NOT NULL AND "2024YR" IS NOT NULL
  AND "2024YR" >= "2023YR" AND "2023YR" >= "2022YR"
"""


def sustained_growth_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """As :func:`sustained_growth_by_location`, after dropping years before ``year(as_of) - 2``.

    The latest year M still comes from the unfiltered table, so an ``as_of`` past M
    leaves no location, as the original report does once the calendar moves on.
    """
    df = salaries(spark, data_dir).select(LOCATION, YEAR, PAY)
    m = latest_period(df, YEAR)
    recent = df.where(F.col(YEAR) >= F.lit(as_of.year - 2))
    labels = ("2022YR", "2023YR", "2024YR")
    out = sustained_growth(recent, [LOCATION], YEAR, PAY, labels, latest=m)
    return out.select(LOCATION, "2024YR", "2023YR", "2022YR")


SUSTAINED_GROWTH_AS_OF_SQL = """
WITH m AS (SELECT max(work_year) AS m FROM salaries),
r AS (SELECT * FROM salaries WHERE work_year >= 2024 - 2),
p AS (SELECT company_location,
        avg(CASE WHEN work_year = m.m THEN salary_in_usd END) AS "2024YR",
        avg(CASE WHEN work_year = m.m - 1 THEN salary_in_usd END) AS "2023YR",
        avg(CASE WHEN work_year = m.m - 2 THEN salary_in_usd END) AS "2022YR"
      FROM r, m GROUP BY company_location)
SELECT * FROM p WHERE "2022YR" IS NOT NULL AND "2023YR" IS NOT NULL AND "2024YR" IS NOT NULL
  AND "2024YR" >= "2023YR" AND "2023YR" >= "2022YR"
"""


def sustained_growth_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose mean pay rose strictly in each of the latest three years."""
    df = salaries(spark, data_dir).select(LOCATION, YEAR, PAY)
    names = ("mean_m2", "mean_m1", "mean_m0")
    return sustained_growth(df, [LOCATION], YEAR, PAY, names, strict=True).select(LOCATION, *names)


SUSTAINED_GROWTH_STRICT_SQL = """
WITH m AS (SELECT max(work_year) AS m FROM salaries),
p AS (SELECT company_location,
        avg(CASE WHEN work_year = m.m - 2 THEN salary_in_usd END) AS mean_m2,
        avg(CASE WHEN work_year = m.m - 1 THEN salary_in_usd END) AS mean_m1,
        avg(CASE WHEN work_year = m.m THEN salary_in_usd END) AS mean_m0
      FROM salaries, m GROUP BY company_location)
SELECT * FROM p WHERE mean_m2 IS NOT NULL AND mean_m1 IS NOT NULL AND mean_m0 IS NOT NULL
  AND mean_m0 > mean_m1 AND mean_m1 > mean_m2
"""


def growth_streak_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, how many consecutive latest years its mean pay has not fallen."""
    df = salaries(spark, data_dir).select(LOCATION, YEAR, PAY)
    return growth_streak(df, LOCATION, YEAR, PAY, latest_period(df, YEAR)).select(
        LOCATION, "streak", "first_year"
    )


GROWTH_STREAK_BY_LOCATION_SQL = """
WITH m AS (SELECT max(work_year) AS m FROM salaries),
y AS (SELECT company_location, work_year, avg(salary_in_usd) AS a FROM salaries GROUP BY ALL),
s AS (SELECT *, lead(work_year) OVER w AS py, lead(a) OVER w AS pa, row_number() OVER w AS rn
      FROM y WINDOW w AS (PARTITION BY company_location ORDER BY work_year DESC)),
g AS (SELECT s.*, coalesce(s.work_year = m.m - rn + 1 AND py = s.work_year - 1 AND a >= pa, false) AS good
      FROM s, m)
SELECT company_location, CAST(min(CASE WHEN NOT good THEN rn END) - 1 AS INTEGER) AS streak,
  CAST((SELECT m FROM m) - (min(CASE WHEN NOT good THEN rn END) - 1) AS INTEGER) AS first_year
FROM g GROUP BY company_location
"""


def remote_mix_shift(spark: SparkSession, data_dir: str, before: int = 2021, after: int = 2024) -> DataFrame:
    """Each level's share of fully remote rows in ``before`` against ``after``.

    Counts per level come from one aggregation over the remote rows; the yearly
    totals are scalar subqueries.
    """
    df = salaries(spark, data_dir).where(F.col("remote_ratio") == 100)
    per_level = df.groupBy(LEVEL).agg(
        F.count_if(F.col(YEAR) == before).alias("__c0"),
        F.count_if(F.col(YEAR) == after).alias("__c1"),
    )
    # yearly totals are uncorrelated scalar subqueries over the same remote rows
    t0 = df.select(F.count_if(F.col(YEAR) == before)).scalar()
    t1 = df.select(F.count_if(F.col(YEAR) == after)).scalar()
    joined = per_level.where((F.col("__c0") > 0) & (F.col("__c1") > 0))
    p0 = percent(F.col("__c0"), t0)
    p1 = percent(F.col("__c1"), t1)
    return joined.select(
        LEVEL,
        p0.alias("Per2021"),
        p1.alias("Per2024"),
        F.when(p1 > p0, F.lit("Increase")).otherwise(F.lit("Decrease")).alias("IncDec"),
    )


REMOTE_MIX_SHIFT_SQL = """
WITH r AS (SELECT * FROM salaries WHERE remote_ratio = 100),
t AS (SELECT count_if(work_year = 2021) AS t0, count_if(work_year = 2024) AS t1 FROM r),
c AS (SELECT experience_level, count_if(work_year = 2021) AS c0, count_if(work_year = 2024) AS c1
      FROM r GROUP BY experience_level),
p AS (SELECT experience_level,
        CAST(c0 AS DOUBLE) * 100.0 / CAST(t0 AS DOUBLE) AS Per2021,
        CAST(c1 AS DOUBLE) * 100.0 / CAST(t1 AS DOUBLE) AS Per2024
      FROM c, t WHERE c0 > 0 AND c1 > 0)
SELECT *, CASE WHEN Per2024 > Per2021 THEN 'Increase' ELSE 'Decrease' END AS IncDec FROM p
"""


def salary_yoy(spark: SparkSession, data_dir: str, before: int = 2023, after: int = 2024) -> DataFrame:
    """Percent change of mean pay per level and title between two years, largest first.

    Both yearly means come from one pass; the percentage is rounded once from the
    exact integer sums and counts, halves away from zero.
    """
    df = salaries(spark, data_dir).where(F.col(YEAR).isin(before, after))
    sums = df.groupBy(LEVEL, TITLE).agg(
        F.sum(F.when(F.col(YEAR) == before, F.col(PAY).cast("long"))).alias("__s0"),
        F.count_if(F.col(YEAR) == before).alias("__n0"),
        F.sum(F.when(F.col(YEAR) == after, F.col(PAY).cast("long"))).alias("__s1"),
        F.count_if(F.col(YEAR) == after).alias("__n1"),
    )
    both = sums.where((F.col("__n0") > 0) & (F.col("__n1") > 0))
    s0, n0 = F.col("__s0").cast("decimal(38,0)"), F.col("__n0").cast("decimal(38,0)")
    s1, n1 = F.col("__s1").cast("decimal(38,0)"), F.col("__n1").cast("decimal(38,0)")
    # (s1/n1 - s0/n0) / (s0/n0) * 100  ==  (s1*n0 - s0*n1) * 100 / (s0*n1)
    yoy = round_ratio((s1 * n0 - s0 * n1) * F.lit(100).cast("decimal(38,0)"), s0 * n1, 0, 2)
    out = both.select(
        LEVEL,
        TITLE,
        (F.col("__s0").cast("double") / F.col("__n0")).alias("AvgSalary2023"),
        (F.col("__s1").cast("double") / F.col("__n1")).alias("AvgSalary2024"),
        yoy.cast("decimal(20,2)").alias("YOY"),
    )
    return out.orderBy(F.col("YOY").desc_nulls_last(), LEVEL, TITLE)


SALARY_YOY_SQL = """
WITH g AS (SELECT experience_level, job_title,
        sum(CASE WHEN work_year = 2023 THEN salary_in_usd END)::HUGEINT AS s0,
        count_if(work_year = 2023)::HUGEINT AS n0,
        sum(CASE WHEN work_year = 2024 THEN salary_in_usd END)::HUGEINT AS s1,
        count_if(work_year = 2024)::HUGEINT AS n1
      FROM salaries GROUP BY experience_level, job_title),
b AS (SELECT *, (s1 * n0 - s0 * n1) * 100 * 100 AS num, s0 * n1 AS den FROM g WHERE n0 > 0 AND n1 > 0)
SELECT experience_level, job_title,
  CAST(s0 AS DOUBLE) / CAST(n0 AS DOUBLE) AS AvgSalary2023,
  CAST(s1 AS DOUBLE) / CAST(n1 AS DOUBLE) AS AvgSalary2024,
  CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.01
       AS DECIMAL(20,2)) AS YOY
FROM b
"""


def salary_year_pivot(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Mean pay per location with one column per latest year (``y_m4`` .. ``y_m0``) and a row count.

    The years are relative to the table's latest year, so the pivot has a fixed set
    of columns and needs no distinct-value pass; it is one conditional aggregation.
    """
    df = salaries(spark, data_dir).select(LOCATION, YEAR, PAY)
    m = latest_period(df, YEAR)
    recent = df.where(F.col(YEAR) >= m - (years - 1)).where(F.col(YEAR) <= m)
    names = {f"y_m{i}": m - i for i in range(years - 1, -1, -1)}
    return period_means(recent, [LOCATION], YEAR, PAY, names, extra=[F.count(F.lit(1)).alias("rows")])


SALARY_YEAR_PIVOT_SQL = """
WITH m AS (SELECT max(work_year) AS m FROM salaries)
SELECT company_location,
  avg(CASE WHEN work_year = m.m - 4 THEN salary_in_usd END) AS y_m4,
  avg(CASE WHEN work_year = m.m - 3 THEN salary_in_usd END) AS y_m3,
  avg(CASE WHEN work_year = m.m - 2 THEN salary_in_usd END) AS y_m2,
  avg(CASE WHEN work_year = m.m - 1 THEN salary_in_usd END) AS y_m1,
  avg(CASE WHEN work_year = m.m THEN salary_in_usd END) AS y_m0,
  count(*)::BIGINT AS rows
FROM salaries, m WHERE work_year BETWEEN m.m - 4 AND m.m GROUP BY company_location
"""


def entry_location_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, title) pairs whose entry-level mean pay beats the title's entry-level mean.

    The title mean is rebuilt from the pair aggregates (sum of sums over sum of
    counts), so the raw rows are aggregated once. The comparison is exact.
    """
    en = salaries(spark, data_dir).where(F.col(LEVEL) == "EN")
    pairs = en.groupBy(LOCATION, TITLE).agg(
        F.sum(F.col(PAY).cast("long")).alias("__s"), F.count(F.lit(1)).alias("rows")
    )
    market = pairs.groupBy(TITLE).agg(F.sum("__s").alias("__ms"), F.sum("rows").alias("__mn"))
    j = pairs.join(market, on=TITLE, how="inner")
    def dec(c: str):
        return F.col(c).cast("decimal(38,0)")

    kept = j.where(dec("__s") * dec("__mn") > dec("__ms") * dec("rows"))
    return kept.select(
        LOCATION,
        TITLE,
        (F.col("__s").cast("double") / F.col("rows")).alias("loc_avg"),
        (F.col("__ms").cast("double") / F.col("__mn")).alias("market_avg"),
        "rows",
    )


ENTRY_LOCATION_VS_MARKET_SQL = """
WITH en AS (SELECT * FROM salaries WHERE experience_level = 'EN'),
p AS (SELECT company_location, job_title, sum(salary_in_usd)::HUGEINT AS s, count(*)::BIGINT AS rows
      FROM en GROUP BY ALL),
m AS (SELECT job_title, sum(salary_in_usd)::HUGEINT AS ms, count(*)::HUGEINT AS mn FROM en GROUP BY ALL)
SELECT p.company_location, p.job_title, CAST(p.s AS DOUBLE) / p.rows AS loc_avg,
  CAST(m.ms AS DOUBLE) / CAST(m.mn AS DOUBLE) AS market_avg, p.rows
FROM p JOIN m USING (job_title) WHERE p.s * m.mn > m.ms * p.rows
"""


def remote_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fully remote rows and their percentage per experience level and year."""
    df = salaries(spark, data_dir)
    g = df.groupBy(LEVEL, YEAR).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("remote_ratio") == 100).alias("remote_rows")
    )
    return g.withColumn("remote_pct", percent(F.col("remote_rows"), F.col("rows")))


REMOTE_RATE_BY_LEVEL_SQL = """
SELECT experience_level, work_year, count(*)::BIGINT AS rows, count_if(remote_ratio = 100)::BIGINT AS remote_rows,
  CAST(count_if(remote_ratio = 100) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS remote_pct
FROM salaries GROUP BY experience_level, work_year
"""


def location_title_pay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every location's mean pay within its title (1 = highest).

    Aggregates first, so the ranking window sees one row per (title, location).
    """
    df = salaries(spark, data_dir)
    exact = mean_order(F.sum(PAY), F.count(PAY)).alias("__mean")
    g = df.groupBy(TITLE, LOCATION).agg(F.count(F.lit(1)).alias("rows"), F.avg(PAY).alias("avg_salary"), exact)
    return dense_rank_within(g, [TITLE], "__mean", "pay_rank").drop("__mean")


LOCATION_TITLE_PAY_RANK_SQL = """
WITH g AS (SELECT job_title, company_location, count(*)::BIGINT AS rows, avg(salary_in_usd) AS avg_salary
           FROM salaries GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY job_title ORDER BY avg_salary DESC) AS INTEGER) AS pay_rank FROM g
"""


def level_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min, max pay and distinct titles per year and experience level.

    The distinct-title count is computed as a second, partial aggregation over
    (year, level, title) instead of a ``countDistinct`` that would carry every title
    of a group through one task.
    """
    df = salaries(spark, data_dir)
    per_title = df.groupBy(YEAR, LEVEL, TITLE).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col(PAY).cast("long")).alias("__s"),
        F.min(PAY).alias("__min"),
        F.max(PAY).alias("__max"),
    )
    return per_title.groupBy(YEAR, LEVEL).agg(
        F.sum("__n").alias("rows"),
        (F.sum("__s").cast("double") / F.sum("__n")).alias("avg_salary"),
        F.min("__min").alias("min_salary"),
        F.max("__max").alias("max_salary"),
        F.count(F.lit(1)).alias("titles"),
    )


LEVEL_PAY_SUMMARY_SQL = """
SELECT work_year, experience_level, count(*)::BIGINT AS rows, avg(salary_in_usd) AS avg_salary,
  min(salary_in_usd) AS min_salary, max(salary_in_usd) AS max_salary, count(DISTINCT job_title)::BIGINT AS titles
FROM salaries GROUP BY ALL
"""


def title_pay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of pay per title.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    partially on each task, so a title with most of the rows costs no more memory
    than any other. With ``accuracy`` 10000 the rank error is at most n/10000, and
    groups small enough to fit the summary are exact.
    """
    df = salaries(spark, data_dir)
    return df.groupBy(TITLE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(PAY, 0.5, accuracy).alias("p50"),
        F.percentile_approx(PAY, 0.9, accuracy).alias("p90"),
    )


def residence_abroad_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, rows whose employee lives elsewhere, their share and how many are remote."""
    df = salaries(spark, data_dir)
    abroad = F.col("employee_residence") != F.col(LOCATION)
    g = df.groupBy(LOCATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(abroad).alias("abroad_rows"),
        F.count_if(abroad & (F.col("remote_ratio") == 100)).alias("remote_abroad_rows"),
    )
    return g.select(
        LOCATION, "rows", "abroad_rows", percent(F.col("abroad_rows"), F.col("rows")).alias("abroad_pct"),
        "remote_abroad_rows",
    )


RESIDENCE_ABROAD_SHARE_SQL = """
SELECT company_location, count(*)::BIGINT AS rows,
  count_if(employee_residence <> company_location)::BIGINT AS abroad_rows,
  CAST(count_if(employee_residence <> company_location) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS abroad_pct,
  count_if(employee_residence <> company_location AND remote_ratio = 100)::BIGINT AS remote_abroad_rows
FROM salaries GROUP BY company_location
"""


def duplicate_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    df = salaries(spark, data_dir)
    cols = SALARIES.fieldNames()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_SALARY_ROWS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM salaries GROUP BY ALL HAVING count(*) > 1
"""


def top_paying_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest mean pay; ties by title."""
    df = salaries(spark, data_dir)
    exact = mean_order(F.sum(PAY), F.count(PAY)).alias("__mean")
    g = df.groupBy(TITLE).agg(F.avg(PAY).alias("avg_salary"), F.count(F.lit(1)).alias("rows"), exact)
    return top_k(g, "__mean", k, [TITLE]).drop("__mean")


TOP_PAYING_TITLES_SQL = """
SELECT job_title, avg(salary_in_usd) AS avg_salary, count(*)::BIGINT AS rows FROM salaries
GROUP BY job_title ORDER BY avg_salary DESC, job_title LIMIT 10
"""


# The salary questions answered together by the report bundle: output folder -> query.
REPORT_QUESTIONS = {
    "remote_manager_locations": remote_manager_locations,
    "top_entry_level_locations": top_entry_level_locations,
    "high_pay_remote_share": high_pay_remote_share,
    "entry_pay_vs_title_mean": entry_pay_vs_title_mean,
    "best_location_per_title": best_location_per_title,
    "sustained_growth": sustained_growth_by_location,
    "sustained_growth_as_of": sustained_growth_as_of,
    "remote_mix_shift": remote_mix_shift,
    "salary_yoy": salary_yoy,
}


def write_salary_reports(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Answer every salary question and write each answer to its own folder under ``root``.

    Each answer is its own Spark job with its own pruned, filtered scan of the
    table, so no question pays for columns or rows it does not use. Returns one row
    per question: its name, output folder and row count, read back from the output.
    """
    summary = None
    for name, query in REPORT_QUESTIONS.items():
        path = f"{root}/{name}"
        query(spark, data_dir).write.mode("errorifexists").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("question"), F.lit(path).alias("path"), "rows"
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def salary_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all salary questions in one job, one output folder each; returns the summary."""
    return write_salary_reports(spark, data_dir, run_dir(spark, "salary_report_bundle"))


def standard_titles(records: DataFrame) -> DataFrame:
    """Each distinct ``job_title`` with its standard spelling and the rows of both.

    Spellings that differ only by case or extra spaces are one title. Its standard spelling
    is the one with the most rows, on a tie the first in binary order.
    """
    clean = F.regexp_replace(F.trim("job_title"), " +", " ")
    spelled = records.groupBy("job_title").agg(F.count("*").alias("rows")).withColumn("clean", clean).withColumn("title", F.lower("clean"))
    forms = spelled.groupBy("title", "clean").agg(F.sum("rows").alias("form_rows"))
    best = forms.groupBy("title").agg(
        F.min(F.struct(-F.col("form_rows"), "clean"))["clean"].alias("standard_title"), F.sum("form_rows").alias("title_rows")
    )
    return spelled.join(best, "title").select("job_title", "standard_title", "rows", "title_rows")


def standard_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the salaries with standard job titles as a new table; returns the spellings brought together."""
    records, root = salaries(spark, data_dir), run_dir(spark, "standard_job_titles")
    titles = standard_titles(records)
    titles.write.parquet(f"{root}/titles")
    written = spark.read.schema(titles.schema).parquet(f"{root}/titles")
    update_from(records, written, ["job_title"], {"job_title": "standard_title"}).write.parquet(f"{root}/salaries")
    return written


STANDARD_JOB_TITLES_SQL = """
WITH spelled AS (
  SELECT job_title, regexp_replace(trim(job_title, ' '), ' +', ' ', 'g') AS clean, count(*) AS n FROM salaries GROUP BY 1
), forms AS (SELECT lower(clean) AS title, clean, sum(n) AS n FROM spelled GROUP BY 1, 2),
best AS (
  SELECT title, clean AS standard_title, sum(n) OVER (PARTITION BY title) AS title_rows
  FROM forms QUALIFY row_number() OVER (PARTITION BY title ORDER BY n DESC, clean) = 1
)
SELECT job_title, standard_title, n AS rows, CAST(title_rows AS BIGINT) AS title_rows
FROM spelled JOIN best ON lower(clean) = title
"""


def like_for_like_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, its mean pay against what its records' peers everywhere are paid.

    Peers share the year, level and job title (whatever its case and spaces), so a location's
    mix of work doesn't count for or against it. Rows are first summed per peer group and
    location; only those sums are joined.
    """
    title = F.lower(F.trim(F.regexp_replace("job_title", " +", " "))).alias("title")
    work = ["work_year", "experience_level", "title"]
    rows = salaries(spark, data_dir).select("work_year", "experience_level", title, "company_location", "salary_in_usd")
    local = rows.groupBy(*work, "company_location").agg(F.count(F.lit(1)).alias("n"), F.sum("salary_in_usd").alias("paid"))
    peers = local.groupBy(*work).agg((F.sum("paid") / F.sum("n")).alias("usual"))
    total = local.join(peers, work).groupBy("company_location").agg(
        F.sum("n").alias("records"), F.sum("paid").alias("paid"), F.sum(F.col("n") * F.col("usual")).alias("expected")
    )
    means = total.select("company_location", "records", (F.col("paid") / F.col("records")).alias("mean_pay"), (F.col("expected") / F.col("records")).alias("expected_pay"))
    return means.withColumn("pay_ratio", F.try_divide("mean_pay", "expected_pay"))


LIKE_FOR_LIKE_PAY_SQL = """
WITH r AS (SELECT *, lower(trim(regexp_replace(job_title, ' +', ' ', 'g'), ' ')) AS title FROM salaries),
p AS (SELECT *, avg(salary_in_usd) OVER (PARTITION BY work_year, experience_level, title) AS usual FROM r)
SELECT company_location, count(*)::BIGINT AS records, avg(salary_in_usd) AS mean_pay, avg(usual) AS expected_pay,
  avg(salary_in_usd) / nullif(avg(usual), 0) AS pay_ratio
FROM p GROUP BY company_location
"""
