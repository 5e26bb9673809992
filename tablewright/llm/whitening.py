"""Whitening of embeddings: leading principal components, each scaled to variance one.

The distinct vectors are centred and reduced block by block to one triangular factor with the
same covariance (QR), a matrix of dimensions x dimensions. Its singular values and directions
are those of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.llm.singular_values import EPS, leading_directions
from tablewright.session import table_path

COMPONENTS = 4
STEPS = 256


@dataclass
class Whitening:
    """What a fit found: number of vectors, exact sums, and one column, variance and share per component."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, vectors: pd.Series) -> np.ndarray:
        return (np.stack(vectors) - self.mean) @ (self.directions / np.sqrt(self.variances))


def in_steps(embeddings: DataFrame, column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """Add ``x``: the vector in whole steps of 1/``steps``, rounded down.

    Drops rows whose vector is null, empty or has a null or non-finite entry, and rows whose
    vector has another length than most (of equally common lengths, the longest counts).
    """
    value = F.col(column).cast("array<double>")
    bad = F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = embeddings.where(value.isNotNull() & (F.size(value) > 0) & ~bad)
    lengths = whole.groupBy(F.size(value).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.where(F.size(value) == (lengths.length if lengths else 0))
    return whole.withColumn("x", F.transform(value, lambda c: F.floor(c * steps)))


def _triangular(blocks: Iterator[pd.DataFrame], mean: np.ndarray) -> Iterator[pd.DataFrame]:
    """One triangular factor for all rows of a task: centred vectors ``x``, or factors ``r`` of other tasks."""
    factor = np.zeros((0, len(mean)))
    for block in blocks:
        rows = np.stack(block["x"]) - mean if "x" in block else np.concatenate([np.reshape(r, (-1, len(mean))) for r in block["r"]])
        factor = np.linalg.qr(np.concatenate((factor, rows)), mode="r")
    if len(factor):
        yield pd.DataFrame({"r": [factor.ravel()]})


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the rows of ``x`` (whole numbers), each of which counts; None without rows.

    Directions without variance are no components, so there can be fewer than asked for.
    """
    dimensions = vectors.select(F.posexplode("x")).groupBy("pos")
    sums = dimensions.agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n = sums[0].n
    mean = np.array([int(r.s) / n for r in sums])

    def reduce(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _triangular(blocks, mean)

    factors = vectors.select("x").mapInPandas(reduce, "r array<double>")
    for tasks in (32, 1):  # a factor has dimensions x dimensions entries, however many rows it stands for
        factors = factors.repartition(tasks).mapInPandas(reduce, "r array<double>")
    factor = np.reshape(factors.first().r, (-1, len(mean)))
    square = np.zeros((len(mean), len(mean)))
    square[: len(factor)] = factor
    # what rounding leaves of a direction without variance
    noise = (EPS * len(mean)) ** 2 * (np.sum(factor**2) + n * np.sum(mean**2))
    values, directions = leading_directions(square, components, noise)
    return Whitening(n, [int(r.s) for r in sums], directions, values / n, values / np.sum(factor**2))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``x`` is from the identity, at its worst entry."""
    k = len(model.variances)

    def moments(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k + 1))
        for block in blocks:
            rows = np.column_stack((np.ones(len(block)), model.project(block["x"])))
            total += rows.T @ rows
        yield pd.DataFrame({"m": [total.ravel()]})

    summed = vectors.select("x").mapInPandas(moments, "m array<double>").select(F.posexplode("m")).groupBy("pos").agg(F.sum("col").alias("s"))
    total = np.reshape([r.s for r in summed.orderBy("pos").collect()], (k + 1, k + 1)) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add each row's whitened components as an array."""

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.project(x)))

    return vectors.withColumn(name, project("x"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable embedding's first components, with the fit's quality; the fit counts equal vectors once.

    ``deviation`` is the exact sum over dimensions of (n*x - sum)^2, null beyond 64 bits.
    """
    rows = in_steps(spark.read.parquet(table_path(data_dir, "embeddings"))).select("vec_id", "x")
    distinct = stored(rows.select("x").distinct(), "vectors")
    model = fit(distinct)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(s) for s in model.sums]).cast("array<long>")
    off = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    whitened = whiten(rows, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return whitened.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(v)) for v in model.explained])[F.col("place")].alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )
