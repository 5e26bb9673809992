"""Declared-schema readers and the storage helpers used by the jobs."""

from __future__ import annotations

import os

import pytest

from tablewright.session import checkpoint_root, child_dirs, exists, is_file, run_dir, table_path
from tablewright.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_read_table_has_declared_columns_and_types(spark, sf0001, name):
    df = read_table(spark, sf0001, name)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    assert df.count() > 0


def test_storage_helpers(spark, sf0001, tmp_path):
    path = table_path(sf0001, "apps")
    assert is_file(spark, path) and exists(spark, path)
    assert not exists(spark, str(tmp_path / "missing"))
    (tmp_path / "v=1").mkdir()
    (tmp_path / "v=2").mkdir()
    assert child_dirs(spark, str(tmp_path)) == ["v=1", "v=2"]
    assert child_dirs(spark, str(tmp_path / "missing")) == []


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not os.path.exists(a)
