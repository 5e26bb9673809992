"""Column listing and missing-value profiles built from a table's schema.

Profiles are one global aggregation: every count is a conditional count in a single
pass, partially aggregated on each task, so the job reads the table once whatever
its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def list_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``position, column_name`` for each column of ``df``'s schema; reads no rows."""
    rows = [(i + 1, f.name) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string")


def blank_profile(df: DataFrame, exclude: Sequence[str] = (), zero_is_blank: bool = True) -> DataFrame:
    """One row with, per column, the number of values equal to ''.

    For numeric columns a comparison with '' compares with 0 in the original SQL
    dialect, so ``zero_is_blank`` counts zeros there. NULL never counts.
    """
    aggs = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if is_numeric(f.dataType):
            cond = (F.col(f.name) == 0) if zero_is_blank else F.lit(False)
        else:
            cond = F.col(f.name) == F.lit("")
        aggs.append(F.count_if(cond).alias(f.name))
    return df.agg(*aggs)


def missing_value_profile(df: DataFrame) -> DataFrame:
    """One row per column: NULLs, '' values, 'NA' values and zeros.

    ``empties`` and ``na`` are NULL for numeric columns, ``zeros`` NULL for text.
    All counts come from one aggregation, then one row per column is exploded from it.
    """
    aggs, specs = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        num = is_numeric(f.dataType)
        parts = {
            "nulls": F.count_if(c.isNull()),
            "empties": None if num else F.count_if(c == F.lit("")),
            "na": None if num else F.count_if(c == F.lit("NA")),
            "zeros": F.count_if(c == 0) if num else None,
        }
        names = {}
        for k, e in parts.items():
            alias = f"__{i}_{k}"
            if e is None:
                names[k] = None
            else:
                aggs.append(e.alias(alias))
                names[k] = alias
        specs.append((f.name, i + 1, names))
    wide = df.agg(*aggs)
    rows = []
    for name, pos, names in specs:
        vals = [F.col(names[k]) if names[k] else F.lit(None).cast("bigint") for k in ("nulls", "empties", "na", "zeros")]
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(pos).alias("position"),
                             *[v.cast("bigint").alias(k) for v, k in zip(vals, ("nulls", "empties", "na", "zeros"))]))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
