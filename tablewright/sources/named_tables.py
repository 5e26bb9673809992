"""Tables known by name, kept across runs in one folder of shared storage.

A table is a list of Parquet folders, its parts. Which parts each table has stands in a small
catalogue file; every change writes the next catalogue file and never touches an earlier one
or a written part. So a change of several tables takes effect in one step or not at all, and a
reader always sees the tables as some change left them::

    tables = NamedTables(spark, "/shared/shop")
    with tables.change() as change:
        change.replace("apps", apps)
        change.append("price_log", log)
    tables.read("apps")

A part can carry a label, such as a day. ``append`` with a label takes the place of the parts
that had it, and ``read`` can return one label's rows.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import _fs, child_dirs


class ChangedMeanwhile(RuntimeError):
    """Another run changed the tables since this change began; nothing of this change is kept."""


class Change:
    """What one change does to the tables; rows are written at once, but show only when it ends."""

    def __init__(self, tables: NamedTables) -> None:
        self.tables = tables
        self.number, self.catalogue = tables._newest()

    def _write(self, name: str, rows: DataFrame, label: str | None) -> dict:
        folder = os.path.join("parts", f"{name}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(os.path.join(self.tables.root, folder))
        return {"folder": folder, "label": label}

    def create(self, name: str, schema: T.StructType) -> None:
        """An empty table; one of that name must not exist yet."""
        if name in self.catalogue:
            raise ValueError(f"table {name!r} exists")
        self.catalogue[name] = {"schema": schema.jsonValue(), "parts": []}

    def replace(self, name: str, rows: DataFrame) -> None:
        """The table has these rows and columns from now on, whether it existed or not."""
        self.catalogue[name] = {"schema": rows.schema.jsonValue(), "parts": [self._write(name, rows, None)]}

    def append(self, name: str, rows: DataFrame, label: str | None = None) -> None:
        """Add rows with the table's columns; a table that doesn't exist is created."""
        if name not in self.catalogue:
            self.create(name, rows.schema)
        table = self.catalogue[name]
        wanted = T.StructType.fromJson(table["schema"])
        if [(f.name, f.dataType) for f in rows.schema] != [(f.name, f.dataType) for f in wanted]:
            raise ValueError(f"rows for {name!r} have other columns: {rows.schema.simpleString()}")
        kept = [p for p in table["parts"] if label is None or p["label"] != label]
        table["parts"] = [*kept, self._write(name, rows, label)]

    def append_by(self, name: str, rows: DataFrame, column: str) -> None:
        """:meth:`append` each value's rows under the value as label, all in one job.

        ``column`` is only the label and not one of the table's columns.
        """
        folder = os.path.join("parts", f"{name}-{uuid.uuid4().hex[:12]}")
        path = os.path.join(self.tables.root, folder)
        rows.withColumn(column, F.col(column).cast("string")).write.partitionBy(column).parquet(path)
        found = {unquote(d.partition("=")[2]): os.path.join(folder, d) for d in child_dirs(self.tables.spark, path)}
        if name not in self.catalogue:
            self.create(name, rows.drop(column).schema)
        table = self.catalogue[name]
        kept = [p for p in table["parts"] if p["label"] not in found]
        table["parts"] = [*kept, *({"folder": f, "label": label} for label, f in found.items())]

    def drop(self, name: str) -> None:
        """Forget the table with all its labels; nothing happens if it doesn't exist."""
        self.catalogue.pop(name, None)


class NamedTables:
    """The tables in one folder, which all runs and executors share."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def _newest(self) -> tuple[int, dict]:
        fs, folder = _fs(self.spark, os.path.join(self.root, "catalogue"))
        if not fs.exists(folder):
            return 0, {}
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        return max(numbers, default=0), self._catalogue(max(numbers, default=0))

    def _catalogue(self, number: int) -> dict:
        if not number:
            return {}
        fs, path = _fs(self.spark, os.path.join(self.root, "catalogue", f"{number}.json"))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, number: int, catalogue: dict) -> None:
        """Write a catalogue file under another name, then rename it, unless the number is taken."""
        folder = os.path.join(self.root, "catalogue")
        fs, draft = _fs(self.spark, os.path.join(folder, f"draft-{uuid.uuid4().hex}"))
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(catalogue, indent=1).encode()))
        stream.close()
        jvm, context = self.spark.sparkContext._jvm, self.spark.sparkContext
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        never_over = context._gateway.new_array(rename, 1)
        never_over[0] = rename.NONE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(draft).toUri(), context._jsc.hadoopConfiguration())
        _, final = _fs(self.spark, os.path.join(folder, f"{number}.json"))
        try:
            files.rename(draft, final, never_over)
        except Exception as error:
            fs.delete(draft, False)
            if fs.exists(final):
                raise ChangedMeanwhile(self.root) from error
            raise

    @contextmanager
    def change(self) -> Iterator[Change]:
        """All that is done to the ``Change`` takes effect when the block ends without an error."""
        change = Change(self)
        yield change
        self._publish(change.number + 1, change.catalogue)

    def names(self) -> list[str]:
        return sorted(self._newest()[1])

    def labels(self, name: str) -> list[str]:
        return sorted(p["label"] for p in self._table(name)["parts"] if p["label"] is not None)

    def _table(self, name: str) -> dict:
        catalogue = self._newest()[1]
        if name not in catalogue:
            raise KeyError(f"no table {name!r} in {self.root}")
        return catalogue[name]

    def read(self, name: str, label: str | None = None) -> DataFrame:
        """The rows of a table, or those under one label, as the newest change left them.

        The result keeps reading those rows, whatever is changed later.
        """
        table = self._table(name)
        schema = T.StructType.fromJson(table["schema"])
        folders = [os.path.join(self.root, p["folder"]) for p in table["parts"] if label is None or p["label"] == label]
        if label is not None and not folders:
            raise KeyError(f"table {name!r} has nothing under {label!r}")
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def register(self) -> None:
        """Make every table readable by its name in this session's SQL, as it is now."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """Folders that no table has any more, for whoever looks after the storage to remove.

        A reader or a change that is still running may use them.
        """
        fs, parts = _fs(self.spark, os.path.join(self.root, "parts"))
        used = {os.path.join(*p["folder"].split("/")[:2]) for t in self._newest()[1].values() for p in t["parts"]}
        found = [os.path.join("parts", s.getPath().getName()) for s in fs.listStatus(parts)] if fs.exists(parts) else []
        return sorted(os.path.join(self.root, f) for f in found if f not in used)
