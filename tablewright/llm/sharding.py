"""Sharding documents into parts of nearly equal bytes with one exchange (histogram sort).

Documents are ordered by a key: a hash of the text, then a hash of the id. Equal texts stand
together, and a text with very many copies can still be divided. Before any document moves,
splitters are found on the keys alone: the exact bytes below a set of probes are counted on
all partitions, and the probes close in on the key at which each part should end, until all
splitters are within the tolerance. A splitter then moves to the nearest border between two
texts if that is near enough. So copies that fill less than a tenth of a shard always stay
together, and only larger groups can be divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.common import documents, free_name, stored, text_or_empty

SHARDS = 40
ROW_BYTES = 16
TOLERANCE = 0.002
# A splitter moves this far, against a shard's bytes, to keep equal texts in one shard.
TEXT_TOLERANCE = 0.05
PROBES = 32
# Shards larger than this are sorted in several pieces.
PIECE_BYTES = 256 << 20
ID_BITS = 24
KEY_END = (1 << 63) - 1


def document_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + ROW_BYTES


def sort_key() -> Column:
    """39 bits of the text's hash, then 24 bits of the id's. A null text counts as empty."""
    text = F.shiftrightunsigned(F.xxhash64(text_or_empty()), ID_BITS + 1)
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe, and in total as the last element."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for frame in frames:
            slot = np.searchsorted(probes, frame["key"].to_numpy(), "right")
            np.add.at(size, slot, frame["size"].to_numpy())
            rows += np.bincount(slot, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pd.DataFrame({"slot": used, "size": size[used], "rows": rows[used]})

    counted = keys.select("key", "size").mapInPandas(count, "slot long, size long, rows long")
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for r in counted.groupBy("slot").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        size[r["slot"]], rows[r["slot"]] = r["size"], r["rows"]
    return np.cumsum(size), np.cumsum(rows)


def find_splitters(keys: DataFrame, parts: int, total: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """``parts - 1`` ascending keys; part i holds the keys from splitter i - 1 up to below splitter i."""
    goal = total * np.arange(1, parts) / parts
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, KEY_END, np.int64)
    below_low, below_high = np.zeros(parts - 1), np.full(parts - 1, float(total))
    while True:
        close = np.minimum(goal - below_low, below_high - goal) <= tolerance * total / parts
        active = ~close & (high - low > 1)
        if not active.any():
            break
        step = np.maximum((high - low)[active] // (PROBES + 1), 1)
        probes = low[active][:, None] + step[:, None] * np.arange(1, PROBES + 1)
        probes = np.unique(np.minimum(probes, high[active][:, None] - 1))
        below = count_below(keys, probes)[0][:-1]
        at = np.searchsorted(below, goal, "right")  # probes before this have at most the goal below them
        for i in np.flatnonzero(active):
            if at[i] > 0 and probes[at[i] - 1] > low[i]:
                low[i], below_low[i] = probes[at[i] - 1], below[at[i] - 1]
            if at[i] < len(probes) and probes[at[i]] < high[i]:
                high[i], below_high[i] = probes[at[i]], below[at[i]]
    splitters = np.where(goal - below_low <= below_high - goal, low, high)
    start = splitters >> ID_BITS << ID_BITS
    borders = np.unique(np.concatenate((start, np.minimum(start, KEY_END - (1 << ID_BITS)) + (1 << ID_BITS))))
    if len(borders):
        below = count_below(keys, borders)[0][:-1]
        nearest = np.abs(below[None, :] - goal[:, None]).argmin(1)
        near = np.abs(below[nearest] - goal) <= TEXT_TOLERANCE * total / parts
        splitters = np.where(near, borders[nearest], splitters)
    return np.maximum.accumulate(splitters)


def shard_documents(docs: DataFrame, shards: int = SHARDS, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard.

    Rows equal in id and text can't be told apart by the key and share a shard. Columns of
    the input that are called ``shard`` or ``slot`` are replaced.
    """
    keys = stored(docs.select(sort_key().alias("key"), document_bytes().alias("size")), "shard_keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * piece_bytes)))
    splitters = find_splitters(keys, shards * pieces, total)
    rows = np.concatenate(([0], count_below(keys, splitters)[1][:-1]))
    before = rows - np.repeat(rows[::pieces], pieces)

    @F.pandas_udf("struct<piece:int,before:long>")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(splitters, key.to_numpy(), "right")
        return pd.DataFrame({"piece": piece.astype("int32"), "before": before[piece]})

    key, at = free_name(docs, "sort_key"), free_name(docs, "place")
    placed = docs.withColumn(key, sort_key()).withColumn(at, place(key))
    row = F.row_number().over(Window.partitionBy(f"{at}.piece").orderBy(key, "doc_id"))
    shard = F.floor(F.col(f"{at}.piece") / pieces).cast("int")
    return placed.withColumn("slot", F.col(f"{at}.before") + row - 1).withColumn("shard", shard).drop(key, at)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with the size and CRC-32 of the text that lies there."""
    sharded = shard_documents(documents(spark, data_dir).select("doc_id", "text"))
    return sharded.select(
        "doc_id",
        document_bytes().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
