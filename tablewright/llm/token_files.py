"""Token-id files coded with a static range asymmetric numeral system.

All files of a corpus share one frequency table. Documents are sorted by id and cut into
blocks of whole documents; every block is coded on its own, so blocks can be decoded in
parallel. Inside a block, token i belongs to lane i modulo the number of lanes; each lane
has its own coder state and all lanes write into one stream of 32-bit words. At fixed steps
the block keeps the states and the place in the stream, so that decoding can start there. A
CRC-32 of the ids shows damage. Blocks are rows of Parquet files: written by committed
tasks, readable on any storage Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.common import documents, stored
from tablewright.llm.tokens import encode_texts, tokenizer_path
from tablewright.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SCALE_BITS = 20
LANES = 4096
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 256
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
BLOCK_COLUMNS = (
    "doc_ids array<long>, lengths array<long>, tokens long, lanes int, stream binary,"
    " states binary, checkpoints array<long>, ids_crc32 long, before long"
)


class FrequencyTable:
    """Shares of the ids in units of ``2 ** -SCALE_BITS``; every id that occurs has at least one."""

    def __init__(self, counts: dict[int, int]):
        size, scale = max(counts, default=0) + 1, 1 << SCALE_BITS
        raw = np.zeros(size, np.float64)
        raw[list(counts)] = list(counts.values())
        used = raw > 0
        share = np.where(used, np.maximum(1, np.floor(raw * (scale - used.sum()) / max(raw.sum(), 1))), 0).astype(np.int64)
        if used.any():
            excess = int(share.sum()) - scale
            for i in np.argsort(-share, kind="stable"):  # what rounding left over goes to the commonest, or is taken from them
                change = -excess if excess < 0 else -min(excess, int(share[i]) - 1)
                share[i] += change
                excess += change
                if not excess:
                    break
        self.share, self.start = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
        self.of_slot = np.repeat(np.arange(size, dtype=np.uint32), share)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[int, bytes, bytes, list[int]]:
    """(lanes, stream, states, checkpoints) of one block; the last token is coded first.

    ``states`` holds the lanes' states at each checkpoint, ``checkpoints`` the word of the
    stream that is read next there. The first one is the block's start.
    """
    lanes = min(LANES, len(ids))
    state = np.full(lanes, LOWEST, np.uint64)
    words, written, marks = [], 0, []
    bits, mask = np.uint64(SCALE_BITS), np.uint64(0xFFFFFFFF)
    room = np.uint64(63 - SCALE_BITS)
    for step in range(-(-len(ids) // lanes) - 1, -1, -1):
        now = ids[step * lanes : (step + 1) * lanes]
        x, share = state[: len(now)], table.share[now]
        full = (x >> room) >= share
        out = (x[full] & mask).astype("<u4")
        words.append(out)
        written += len(out)
        x = np.where(full, x >> WORD_BITS, x)
        whole = x // share
        state[: len(now)] = (whole << bits) + (x - whole * share) + table.start[now]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    marks.reverse()
    stream = np.concatenate(words[::-1])
    return lanes, stream.tobytes(), np.concatenate([s for _, s in marks]).astype("<u8").tobytes(), [written - w for w, _ in marks]


def decode_block(
    table: FrequencyTable, tokens: int, lanes: int, stream: bytes, states: bytes, checkpoints: list[int], first: int = 0, last: int | None = None
) -> np.ndarray:
    """The ids from checkpoint ``first`` up to below checkpoint ``last``, by default to the end."""
    words = np.frombuffer(stream, "<u4").astype(np.uint64)
    state = np.frombuffer(states, "<u8").reshape(-1, lanes)[first].copy()
    at, bits, mask = checkpoints[first], np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    begin = first * CHECKPOINT_STEPS * lanes
    end = tokens if last is None or last >= len(checkpoints) else last * CHECKPOINT_STEPS * lanes
    ids = np.empty(end - begin, np.uint32)
    for i in range(0, end - begin, lanes):
        x = state[: min(lanes, end - begin - i)]
        slot = x & mask
        now = table.of_slot[slot]
        ids[i : i + lanes] = now
        x = table.share[now] * (x >> bits) + slot - table.start[now]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << WORD_BITS) | words[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
    return ids


def _narrow(ids: bytes) -> bytes:
    wide = np.frombuffer(ids, "<u4")
    if wide.max(initial=0) >= 1 << 16:
        raise ValueError("token files hold ids below 65,536; this tokenizer has more")
    return wide.astype("<u2").tobytes()


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 16-bit) of each text, closed by the end id."""
    end = np.array([END_ID], "<u4").tobytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([_narrow(x + end) for x in encode_texts(tokenizer, texts)], dtype="object")

    return docs.select("doc_id", ids(F.col("text").cast("string")).alias("ids"))


def count_ids(tokenized: DataFrame) -> dict[int, int]:
    """How often each id occurs; one number per id of the vocabulary comes back."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for frame in frames:
            for ids in frame["ids"]:
                total += np.bincount(np.frombuffer(ids, "<u2"), minlength=1 << 16) if len(ids) > 1 << 16 else 0
            small = b"".join(x for x in frame["ids"] if len(x) <= 1 << 16)
            total += np.bincount(np.frombuffer(small, "<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counted = tokenized.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in counted.collect()}


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text and write it to ``path``: ``blocks`` and the shared ``frequencies``.

    Documents are in ascending order of ``doc_id``, nulls first, within and across files. A
    null text is just the end id.
    """
    spark = docs.sparkSession
    tokenized = stored(tokenize(docs, tokenizer), "token_ids")
    counts = count_ids(tokenized)
    spark.createDataFrame(sorted(counts.items()), "id long, n long").coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(FrequencyTable(counts))

    def block(held: list[tuple[int | None, bytes]], before: int) -> tuple:
        ids = np.frombuffer(b"".join(x for _, x in held), "<u2")
        doc_ids = [i for i, _ in held]
        lanes, stream, states, marks = encode_block(ids, table.value)
        crc = zlib.crc32(ids.astype("<u4").tobytes())
        return doc_ids, [len(x) // 2 for _, x in held], len(ids), lanes, stream, states, marks, crc, before

    names = [c.split()[0] for c in BLOCK_COLUMNS.split(", ")]

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, before = [], 0, 0  # ids held, and ids of this file in earlier blocks
        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"].astype("object"), frame["ids"]):
                held.append((None if pd.isna(doc_id) else int(doc_id), ids))
                size += len(ids) // 2
                if size >= BLOCK_TOKENS:
                    yield pd.DataFrame([block(held, before)], columns=names)
                    held, size, before = [], 0, before + size
        if held:
            yield pd.DataFrame([block(held, before)], columns=names)

    ordered = tokenized.repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"), "ids")
    coded = ordered.mapInPandas(blocks, BLOCK_COLUMNS)
    coded.withColumn("file", F.spark_partition_id()).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    Blocks are decoded in parallel and checked; a damaged block raises an error. ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    counts = {r["id"]: r["n"] for r in spark.read.parquet(f"{path}/frequencies").collect()}
    table = spark.sparkContext.broadcast(FrequencyTable(counts))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("file").agg(F.sum("tokens").alias("file_tokens"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("file_tokens").over(in_order), F.lit(0)).alias("file_start"))
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                ids = decode_block(table.value, r.tokens, r.lanes, r.stream, r.states, r.checkpoints).astype("<u4").tobytes()
                if zlib.crc32(ids) != r.ids_crc32:
                    raise ValueError(f"block {r.block} is damaged")
                ends = np.cumsum(np.asarray(r.lengths, np.int64))
                begins = ends - r.lengths
                yield pd.DataFrame(
                    {
                        "file": r.file,
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in r.doc_ids], "Int64"),
                        "begin": r.before + begins,
                        "n_tokens": r.lengths,
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())],
                    }
                )

    decoded = blocks.mapInPandas(decode, "file int, doc_id long, begin long, n_tokens long, ids binary")
    # one row per file, so this side is small whatever the corpus
    return decoded.join(F.broadcast(files), "file").select("doc_id", (F.col("file_start") + F.col("begin")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token files, read them back, and list what they hold per document."""
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir), path, tokenizer_path(TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
