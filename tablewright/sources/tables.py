"""Declared schemas of the raw tables and a reader that enforces them.

Schemas are declared, never inferred. Reading through :func:`read_table` selects the
declared columns in declared order, so column pruning and filter pushdown reach the
Parquet scan for whatever a query goes on to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.session import table_path

TEXT = T.StringType()
PRICE = T.DecimalType(4, 2)
COST = T.DecimalType(8, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SALARIES = _schema(
    ("work_year", T.IntegerType(), False),
    ("experience_level", TEXT, False),
    ("employment_type", TEXT, False),
    ("job_title", TEXT, False),
    ("salary", T.IntegerType(), False),
    ("salary_currency", TEXT, False),
    ("salary_in_usd", T.IntegerType(), False),
    ("employee_residence", TEXT, False),
    ("remote_ratio", T.IntegerType(), False),
    ("company_location", TEXT, False),
    ("company_size", TEXT, False),
)

APPS = _schema(
    ("App", TEXT, False),
    ("Category", TEXT, False),
    ("Rating", PRICE, False),
    ("Reviews", T.IntegerType(), False),
    ("Size", TEXT, False),
    ("Installs", T.IntegerType(), False),
    ("Type", TEXT, False),
    ("Price", PRICE, False),
    ("Content_Rating", TEXT, False),
    ("Genres", TEXT, False),
    ("Last_Updated", T.DateType(), False),
    ("Current_Ver", TEXT, False),
    ("Android_Ver", TEXT, False),
)

PRICE_UPDATES = _schema(
    ("seq", T.LongType(), False),
    ("App", TEXT, False),
    ("NewPrice", PRICE, True),
    ("UpdatedTime", T.TimestampNTZType(), False),
    ("ArrivedTime", T.TimestampNTZType(), False),
)

RESTAURANTS = _schema(
    ("a", T.LongType(), False),
    ("name", TEXT, False),
    ("online_order", TEXT, False),
    ("book_table", TEXT, False),
    ("rating", PRICE, False),
    ("votes", T.IntegerType(), False),
    ("location", TEXT, False),
    ("rest_type", TEXT, True),
    ("dish_liked", TEXT, True),
    ("cuisines", TEXT, True),
    ("approx_cost", COST, False),
    ("type", TEXT, True),
)

CSV_LINES = _schema(
    ("line_id", T.LongType(), False),
    ("file", TEXT, False),
    ("line_no", T.IntegerType(), False),
    ("line", TEXT, False),
)

APP_LISTINGS = T.StructType([T.StructField("listing_id", T.LongType(), False), *APPS.fields])

LISTING_PRICE_LOG = _schema(
    ("log_id", T.LongType(), False),
    ("listing_id", T.LongType(), False),
    ("App", TEXT, False),
    ("OldPrice", PRICE, False),
    ("NewPrice", PRICE, False),
    ("UpdatedTime", T.TimestampNTZType(), False),
)

SCHEMAS: dict[str, T.StructType] = {
    "salaries": SALARIES,
    "apps": APPS,
    "price_updates": PRICE_UPDATES,
    "restaurants": RESTAURANTS,
    "csv_lines": CSV_LINES,
    "app_listings": APP_LISTINGS,
    "listing_price_log": LISTING_PRICE_LOG,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet readers treat every column as nullable; the declared nullability is
    documentation and is checked by the CSV loaders, not here.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(_nullable(schema)).parquet(table_path(data_dir, name))
    return df.select(*schema.fieldNames())


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salaries")


def apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "apps")


def price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_updates")


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurants")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def app_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_listings")


def listing_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_price_log")
