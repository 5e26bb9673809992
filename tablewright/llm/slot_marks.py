"""A bitmap of fixed size that marks 64-bit hashes, to pass over most rows that can't matter.

A hash falls in the slot of its upper bits. Hashes that share a slot are marked together, so a
marked row may turn out not to matter, but none that matters is missed. The larger the corpus,
the fuller the bitmap and the less it spares; its size never grows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^27 bits are 16 MB.
SLOT_BITS = 27
# Neighbouring slots whose counts are passed on in one piece.
PIECE = 1 << 15


def slot_column(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - SLOT_BITS)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def marks(marked: DataFrame) -> np.ndarray:
    """The bitmap of the column ``slot``, put together by Spark."""
    bit = F.col("slot") + 1  # Spark's bitmaps count values and chunks from 1
    chunks = marked.groupBy(F.bitmap_bucket_number(bit).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    for row in chunks.collect():  # as many bytes as ``found`` at most
        start = (row.chunk - 1) * len(row.bits)
        found[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def frequent_marks(rows: DataFrame, slots_of: Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]], least: int) -> np.ndarray:
    """The bitmap of the slots that ``slots_of`` finds in ``rows`` at least ``least`` times in all.

    Each task counts in an array of fixed size, up to ``least``, and passes it on compressed,
    so that what is shuffled is one or two bytes for each slot in use.
    """
    kind = np.min_scalar_type(least)

    def add(counts: np.ndarray | int, more: np.ndarray) -> np.ndarray:
        return np.minimum(counts, least - more) + more  # never above ``least``

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOT_BITS, kind)
        for found in slots_of(frames):
            slot, n = np.unique(found, return_counts=True)
            counts[slot] = add(counts[slot], np.minimum(n, least).astype(kind))
        pieces = [(i, zlib.compress(piece, 1)) for i, piece in enumerate(counts.reshape(-1, PIECE)) if piece.any()]
        yield pd.DataFrame(pieces, columns=["piece", "counts"])

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for piece, counts in zip(frame["piece"], frame["counts"]):
                totals[piece] = add(totals.get(piece, 0), np.frombuffer(zlib.decompress(counts), kind))
        bits = [(i, np.packbits(n >= least, bitorder="little").tobytes()) for i, n in totals.items()]
        yield pd.DataFrame(bits, columns=["piece", "bits"])

    counted = rows.mapInPandas(count, "piece int, counts binary").repartition("piece")
    found = np.zeros(((1 << SLOT_BITS) // PIECE, PIECE // 8), np.uint8)
    for row in counted.mapInPandas(total, "piece int, bits binary").collect():  # as many bytes as ``found`` at most
        found[row.piece] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def is_marked(found: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (found[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
