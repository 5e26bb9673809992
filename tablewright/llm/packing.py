"""Packing documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full sequences and one shorter first piece.
The other pieces are spread evenly over packing groups. In each group they are placed best
fit first, longest first. A local search then works on the sequences that still have room:
it moves a piece into a fuller sequence, or swaps one or two pieces of an emptier sequence
for one shorter piece of a fuller one. Every step raises the sum of squared fills, so the
search ends, and sequences that run empty are dropped.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import documents, stored
from tablewright.llm.tokens import encode_texts, tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
# Pieces packed together by one task. More make slightly fuller sequences; this many fit any worker.
GROUP_PIECES = 50_000
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def cut(ids: bytes, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32 of its ids): full pieces, with any remainder as the first."""
    n, raw = len(ids) // 4, memoryview(ids)
    first = n % size or min(n, size)
    starts = [0, *range(first, n, size)]
    return [(i, a, b - a, zlib.crc32(raw[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences as lists of item numbers; each item goes where the least room is left over."""
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for item in order:
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[own].append(item)
        else:
            room, own = size, len(bins)
            bins.append([item])
        by_room[room - length].append(own)
        rooms |= 1 << (room - length)
    return bins


def _swap(low: list[tuple[int, int]], high: list[tuple[int, int]], room: int) -> tuple[list, list] | None:
    """What the emptier sequence gives and gets so that the fuller one gains most, at most ``room``.

    Items are (length, number), sorted. One item moves, or one or two are exchanged for one.
    Of items equal in length only as many are tried as one exchange can use.
    """
    low = [a for i, a in enumerate(low) if i < 2 or low[i - 2][0] < a[0]]
    high = [a for i, a in enumerate(high) if i < 1 or high[i - 1][0] < a[0]]
    gives = [(a[0], [a]) for a in low]
    gives += sorted(((a[0] + b[0], [a, b]) for i, a in enumerate(low) for b in low[:i]), key=lambda g: g[0])
    singles, doubles = gives[: len(low)], gives[len(low) :]
    best, found = 0, None
    for gets in (None, *high):
        back = gets[0] if gets else 0
        for options in (singles, doubles if gets else []):
            at = bisect_right(options, back + room, key=lambda g: g[0]) - 1
            if at >= 0 and options[at][0] - back > best:
                best, found = options[at][0] - back, (options[at][1], [gets] if gets else [])
        if best == room:
            break
    return found


def improve(bins: list[list[int]], lengths: list[int], size: int, tries: int = 64) -> list[list[int]]:
    """Empty the least filled sequences into the others by moves and swaps.

    The emptiest sequence is held against those with room, fullest first. Each step shifts
    length from it to a fuller one. After ``tries`` partners in a row without a step, or
    once nothing can move, it is final and the next emptiest follows.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    done = [b for b, f in zip(bins, fill) if f == size]
    opened = sorted((f, k) for k, f in enumerate(fill) if f < size)
    held = {k: sorted((lengths[i], i) for i in bins[k]) for _, k in opened}
    room = sum(size - f for f, _ in opened)  # of all sequences still in ``opened``
    while opened:
        low_fill, low = opened.pop(0)
        room -= size - low_fill
        if room < low_fill and low_fill * 2 > size:
            done.append([i for _, i in held[low]])  # the others' room can't take it and it is well filled
            continue
        misses, at = 0, len(opened) - 1
        while at >= 0 and misses < tries and held[low]:
            high_fill, high = opened[at]
            step = _swap(held[low], held[high], size - high_fill)
            if step is None or high_fill < low_fill:
                misses, at = misses + 1, at - 1
                continue
            given, got = step
            gain = sum(x[0] for x in given) - sum(x[0] for x in got)
            held[low] = sorted([x for x in held[low] if x not in given] + got)
            held[high] = sorted([x for x in held[high] if x not in got] + given)
            opened.pop(at)
            low_fill -= gain
            room -= gain
            if high_fill + gain == size:
                done.append([i for _, i in held[high]])
            else:
                insort(opened, (high_fill + gain, high))
            misses, at = 0, min(at, len(opened) - 1)
        if held[low]:
            done.append([i for _, i in held[low]])
    return done


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``length`` up to ``size``.

    Pieces are dealt out evenly whatever their documents, so no group outgrows a worker, and
    each group packs its own. Other columns pass through.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(frames)
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        first = TaskContext.get().partitionId() << 32
        for k, items in enumerate(improve(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + k, at
                at += lengths[i]
        yield rows.assign(sequence_id=sequence, offset=offset)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(groups).mapInPandas(pack, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document: what it holds and its place in a sequence.

    A document is its text's ids and one end id; a null text is just the end id. Repeated
    rows are packed each for itself. ``ids_crc32`` lets a writer check the ids it puts there.
    """

    @F.pandas_udf(PIECES)
    def cut_ids(texts: pd.Series) -> pd.Series:
        end = np.array([END_ID], "<u4").tobytes()
        return pd.Series([cut(ids + end, size) for ids in encode_texts(tokenizer, texts)])

    pieces = docs.select("doc_id", F.inline(cut_ids(F.col("text").cast("string"))))
    return pack_pieces(stored(pieces, "pieces"), size)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with the sequence and offset they are packed at."""
    return pack_documents(documents(spark, data_dir), tokenizer_path(TOKENIZER))
