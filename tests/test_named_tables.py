"""Named tables: changes of several tables at once, labels, and runs that get in each other's way."""

from __future__ import annotations

import pytest

from tablewright.sources.named_tables import ChangedMeanwhile, NamedTables


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long")


def _values(df):
    return sorted(r.n for r in df.collect())


@pytest.fixture
def tables(spark, tmp_path):
    return NamedTables(spark, str(tmp_path / "shop"))


def test_create_append_replace_and_drop(spark, tables):
    assert tables.names() == []
    with tables.change() as change:
        change.create("log", _rows(spark).schema)
        change.replace("apps", _rows(spark, 1, 2))
    assert tables.names() == ["apps", "log"] and _values(tables.read("log")) == []
    with tables.change() as change:
        change.append("log", _rows(spark, 5))
        change.append("log", _rows(spark, 5, 6))
        change.replace("apps", spark.createDataFrame([("x",)], "name string"))
    again = NamedTables(spark, tables.root)  # as a later run finds them
    assert _values(again.read("log")) == [5, 5, 6] and again.read("apps").columns == ["name"]
    again.register()
    assert spark.sql("SELECT sum(n) FROM log").first()[0] == 16
    with tables.change() as change:
        change.drop("apps")
        change.drop("never there")
        with pytest.raises(ValueError, match="exists"):
            change.create("log", _rows(spark).schema)
        with pytest.raises(ValueError, match="other columns"):
            change.append("log", spark.createDataFrame([("x",)], "name string"))
    assert tables.names() == ["log"] and len(tables.unused_folders()) == 2
    with pytest.raises(KeyError):
        tables.read("apps")


def test_labelled_parts_replace_each_other(spark, tables):
    with tables.change() as change:
        change.append("prices", _rows(spark, 1), "monday")
        change.append("prices", _rows(spark, 2), "tuesday")
    before = tables.read("prices", "monday")
    with tables.change() as change:
        change.append("prices", _rows(spark, 10), "monday")
    assert tables.labels("prices") == ["monday", "tuesday"] and _values(tables.read("prices")) == [2, 10]
    assert _values(before) == [1] and _values(tables.read("prices", "monday")) == [10]
    with pytest.raises(KeyError):
        tables.read("prices", "sunday")


def test_a_broken_or_overtaken_change_leaves_nothing(spark, tables):
    with pytest.raises(ZeroDivisionError):
        with tables.change() as change:
            change.append("log", _rows(spark, 1))
            raise ZeroDivisionError
    assert tables.names() == []
    with pytest.raises(ChangedMeanwhile):
        with tables.change() as slow:
            slow.append("log", _rows(spark, 1))
            with tables.change() as quick:
                quick.append("log", _rows(spark, 2))
    assert _values(tables.read("log")) == [2]
