"""Real CSV files: reading them in parts, loading them over several runs, and an exact round trip.

All field values are made up for the tests.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tablewright.plans import loading as L
from tablewright.sources import csv
from tablewright.sources.named_tables import NamedTables
from tablewright.sources.tables import RESTAURANTS, csv_lines, restaurants


@pytest.fixture(scope="module")
def files(spark, sf0001, tmp_path_factory):
    """The delivered files as real ones; one name has a space."""
    folder = tmp_path_factory.mktemp("files")
    rows = csv_lines(spark, sf0001).orderBy("file", "line_no").collect()
    names = sorted({r.file for r in rows})
    for name in names:
        path = folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("\n".join(r.line for r in rows if r.file == name).encode())
    return folder, names


def test_lines_are_numbered_across_parts(spark, files, sf0001):
    folder, _ = files
    want = sorted((r.file, r.line_no, r.line) for r in csv_lines(spark, sf0001).collect())
    # one record of the table can hold line feeds; in a file those are lines of their own
    want_text = {}
    for f, _, line in want:
        want_text[f] = f"{want_text[f]}\n{line}" if f in want_text else line
    for part_bytes in ("128m", "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        try:
            got = sorted(tuple(r) for r in csv.read_lines(spark, str(folder)).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        for name, text in want_text.items():
            lines = text.removesuffix("\n").split("\n")
            assert [g[1:] for g in got if g[0] == name] == list(enumerate(lines, 1))


def test_real_files_load_like_delivered_lines(spark, files, sf0001):
    folder, _ = files
    got = sorted(map(tuple, L.csv_folder_load(spark, str(folder)).collect()))
    want = sorted(map(tuple, L.incremental_csv_load(spark, sf0001).collect()))
    assert got == want and all(r[2] == r[3] + r[4] for r in got)


def test_files_split_over_runs_load_once(spark, files, sf0001, tmp_path, monkeypatch):
    lines, names = csv_lines(spark, sf0001), files[1]
    want = sorted(map(tuple, L.incremental_csv_load(spark, sf0001, str(tmp_path / "one")).collect()))
    assert [w[0] for w in want] == names
    tables = NamedTables(spark, str(tmp_path / "several"))
    L.load_new_files(tables, lines.where(F.col("file").isin(names[1::2])))
    with monkeypatch.context() as broken:  # a run that breaks off after it has written rows
        broken.setattr(L, "QUARANTINE", "salaries")
        with pytest.raises(ValueError, match="other columns"):
            L.load_new_files(tables, lines)
    for delivered in (names[:3], names[1:], names):
        L.load_new_files(tables, lines.where(F.col("file").isin(delivered)))
    assert sorted(map(tuple, L.load_report(tables).collect())) == want
    one = NamedTables(spark, str(tmp_path / "one"))
    for name in (*L.DATASETS, L.QUARANTINE):
        assert sorted(map(str, tables.read(name).collect())) == sorted(map(str, one.read(name).collect()))


def test_export_and_load_keep_every_value(spark, tmp_path):
    texts = ['a "b", c', "\\", 'x\\"', '"', "\\N", "", "NA", None, " é\r\n,\r", "\n", "'", "many " * 200, "\r"]
    rows = [(i, t or "", "Yes", "No", None, i, "a\\", t, t, texts[-i - 1], None, t) for i, t in enumerate(texts)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RESTAURANTS)
    table = spark.createDataFrame(rows, schema)
    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    table.repartition(3).write.parquet(os.path.join(once, "restaurants.parquet"))
    first = L.csv_export_load(spark, once, str(tmp_path / "csv"))
    assert sorted(first.collect(), key=lambda r: r.a) == table.collect() and first.schema == table.schema
    first.write.parquet(os.path.join(again, "restaurants.parquet"))
    assert sorted(L.csv_export_load(spark, again).collect(), key=lambda r: r.a) == table.collect()
    # any folder of such files loads; records that break the schema are set aside
    more = tmp_path / "more" / "restaurants"
    shutil.copytree(tmp_path / "csv", more)
    (more / "other file.csv").write_text('a,b\n"1","too few"\n"x"' + ',"1"' * 11 + "\n")
    loaded = csv.load_folder(spark, str(tmp_path / "more"), "restaurants", table.schema, str(tmp_path / "loaded"), csv.EXPORTED)
    assert loaded.rows.count() == len(texts)
    assert sorted((r.line_no, r.reason) for r in loaded.quarantine.collect()) == [(2, "field_count"), (3, "type")]


def test_exported_table_equals_the_stored_one(spark, odd):
    got, want = L.csv_export_load(spark, odd), restaurants(spark, odd)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
