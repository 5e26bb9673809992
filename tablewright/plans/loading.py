"""Loading the raw CSV deliveries (``csv_lines``) into the typed tables.

The folder of each file names its target table. Every load declares its schema up
front, skips each file's header, binds fields by position, writes valid rows to the
table and rejected records (with file, line number and reason) to a quarantine.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import run_dir
from tablewright.sources import csv
from tablewright.sources.named_tables import NamedTables
from tablewright.sources.tables import APPS, RESTAURANTS, SALARIES, csv_lines, restaurants

# Target schema of each dataset folder.
DATASETS: dict[str, T.StructType] = {"salaries": SALARIES, "apps": APPS, "restaurants": RESTAURANTS}


def _load(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    root = run_dir(spark, f"{dataset}_load")
    return csv.load_dataset(csv_lines(spark, data_dir), dataset, DATASETS[dataset], root).rows


def salary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the salary CSV files; returns the valid typed rows with file and line number."""
    return _load(spark, data_dir, "salaries")


def app_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app-store CSV files; returns the valid typed rows with file and line number."""
    return _load(spark, data_dir, "apps")


def restaurant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restaurant CSV files; returns the valid typed rows with file and line number."""
    return _load(spark, data_dir, "restaurants")


# What the named tables of a load are called besides the datasets themselves.
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"


def load_new_files(tables: NamedTables, lines: DataFrame) -> None:
    """Add the records of files not loaded before to the tables of their datasets.

    Rejected records go to the table ``quarantine`` with their reason, and the files with
    their number of records to ``loaded_files``. All of it takes effect in one step: a load
    that breaks off leaves the tables as they were, and running it again loads its files.
    A file is known by its name and must be delivered whole. Of two loads at the same time,
    one fails with ``ChangedMeanwhile`` and can be run again.
    """
    with tables.change() as change:
        files = lines.where(csv.dataset_of(F.col("file")).isin(list(DATASETS)))
        if LOADED_FILES in change.catalogue:
            files = files.join(tables.read(LOADED_FILES).select("file"), "file", "left_anti")
        staged = os.path.join(run_dir(lines.sparkSession, "csv_files"), "checked")
        csv.checked_all(files, DATASETS).write.parquet(staged)
        checked = lines.sparkSession.read.parquet(staged)
        for name, schema in DATASETS.items():
            change.append(name, csv.typed_rows(checked.where(F.col("dataset") == name), schema))
        rejected = checked.where(F.col("reason").isNotNull())
        change.append(QUARANTINE, rejected.select("file", "line_no", "reason", "record"))
        counted = checked.groupBy("file").agg(F.count(F.lit(1)).alias("records"))
        named = files.select("file").distinct().join(counted, "file", "left")
        change.append(LOADED_FILES, named.select("file", csv.dataset_of(F.col("file")).alias("dataset"), F.coalesce("records", F.lit(0)).alias("records")))


def load_report(tables: NamedTables) -> DataFrame:
    """Per loaded file: its records, and how many of them stand in its table and in the quarantine."""
    loaded = reduce(DataFrame.union, [tables.read(name).select("file") for name in DATASETS])
    counts = loaded.groupBy("file").agg(F.count(F.lit(1)).alias("loaded"))
    rejects = tables.read(QUARANTINE).groupBy("file").agg(F.count(F.lit(1)).alias("rejected"))
    joined = tables.read(LOADED_FILES).join(counts, "file", "left").join(rejects, "file", "left")
    return joined.select("file", "dataset", "records", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "rejected")])


def incremental_csv_load(spark: SparkSession, data_dir: str, tables_dir: str = "") -> DataFrame:
    """Add the delivered CSV files to the named tables in ``tables_dir``, each file once.

    Run it again with the same ``tables_dir`` after every delivery; without one, a new folder
    is taken. Returns the report over all files loaded so far.
    """
    tables = NamedTables(spark, tables_dir or run_dir(spark, "csv_tables"))
    load_new_files(tables, csv_lines(spark, data_dir))
    return load_report(tables)


def csv_folder_load(spark: SparkSession, folder: str, tables_dir: str = "") -> DataFrame:
    """:func:`incremental_csv_load` for real files: ``folder`` has a subfolder per dataset."""
    tables = NamedTables(spark, tables_dir or run_dir(spark, "csv_tables"))
    load_new_files(tables, csv.read_lines(spark, folder))
    return load_report(tables)


def csv_export_load(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Hand the restaurants over as CSV files in ``folder`` (a new one) and load them back, value for value."""
    root = run_dir(spark, "csv_export")
    folder = folder or os.path.join(root, "files")
    table = restaurants(spark, data_dir)
    csv.export(table, folder)
    # the files can hold whatever the table holds, so no column refuses NULL here
    return csv.load_folder(spark, folder, "restaurants", table.schema, root, csv.EXPORTED).rows.select(table.columns)


def reject_report(lines: DataFrame, root: str) -> DataFrame:
    """Rejected records and distinct files per (dataset, reason) over all known datasets.

    The checked records are written once under ``root`` before counting: a filter on
    the reason would otherwise be pushed into the parse and repeat it per check.
    """
    staged = os.path.join(root, "checked")
    csv.checked_all(lines, DATASETS).select("dataset", "file", "line_no", "reason").write.parquet(staged)
    rejected = lines.sparkSession.read.parquet(staged).where(F.col("reason").isNotNull())
    per_file = rejected.groupBy("dataset", "reason", "file").agg(F.count(F.lit(1)).alias("__n"))
    return per_file.groupBy("dataset", "reason").agg(F.sum("__n").alias("rejects"), F.count(F.lit(1)).alias("files"))


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many CSV records each loader rejects, by target table and reason."""
    return reject_report(csv_lines(spark, data_dir), run_dir(spark, "csv_reject_report"))


def csv_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header checked against its target table's column names."""
    return csv.header_report(csv_lines(spark, data_dir), DATASETS)
