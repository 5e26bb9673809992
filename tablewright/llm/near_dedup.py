"""Near-duplicate documents by SimHash fingerprints, linked through a covering code.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are
linked, and links are followed to groups. Linked fingerprints are found without comparing
all pairs: two fingerprints that differ in at most three bits differ in at most one bit of
their upper or of their lower half. The anchors of a half are the codewords of the perfect
Hamming code on 31 of its bits, so every value lies within one bit of exactly one anchor
(the covering radius). A fingerprint is copied to every anchor within that radius plus the
one bit allowed, which is at most 16 per half. Linked fingerprints then meet at an anchor,
and only those that share an anchor are compared.

Tables with a row per fingerprint or document are joined by merging, never broadcast: the
driver would have to build each of them in its own memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import documents, free_name, stored
from tablewright.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints at one anchor that are compared in one go; larger groups are compared block by block.
ANCHOR_BLOCK = 1024


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: a bit is 1 if it is set in over half the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashed), 1 << 16):
        ones += np.unpackbits(hashed[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of ``text`` as a bigint column; null and word-less texts get zero.

    A-Z is lower-cased, words are split at ASCII white space, repeated shingles count each
    time, and a text of fewer words than a shingle is one shingle.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(F.col("text").cast("binary")))


def _flips(syndrome: int) -> list[int]:
    """Bits to flip to reach each codeword within two bits of a value with this syndrome.

    Bit i of a half has the label i, and a codeword's set bits have labels that XOR to zero.
    Bit 0 is outside the code: it is always cleared.
    """
    pairs = [(i, i ^ syndrome) for i in range(32) if i < i ^ syndrome]
    return [((1 << i) | (1 << j)) & ~1 for i, j in pairs] or [0]


def _anchors(half: Column, tag: int) -> Column:
    syndrome = F.lit(1)
    for k in range(5):
        labelled = sum(1 << i for i in range(32) if i >> k & 1)
        syndrome += F.bit_count(half.bitwiseAND(F.lit(labelled))) % 2 * (1 << k)
    flips = F.array(*[F.array(*[F.lit(f).cast("long") for f in _flips(s)]) for s in range(32)])
    codeword = half.bitwiseAND(F.lit(0xFFFFFFFE))
    return F.transform(F.element_at(flips, syndrome), lambda f: codeword.bitwiseXOR(f) + (tag << 32))


def _spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what all links within ``max_bits`` among ``values`` join; fewer than values."""
    links, rest = [], values
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            # unsigned, as the bits of a negative number's absolute value are counted otherwise
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(at), int(x)) for x in found]
                frontier += list(found)
                rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``max_bits``.

    Values that share an anchor are compared with each other, and the links returned span
    every group found there instead of listing all its pairs. An anchor with many values is
    split into blocks, and each pair of blocks is a group of its own, so a group stays
    within a small multiple of ``ANCHOR_BLOCK`` and no comparison is left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover differences of 0 to 3 bits")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([_spanning_links(np.asarray(g, np.int64), max_bits) for g in groups])

    value = F.col("fingerprint")
    upper, lower = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    copies = fingerprints.select("fingerprint", F.explode(F.concat(_anchors(upper, 0), _anchors(lower, 1))).alias("anchor"))
    shared = copies.groupBy("anchor").count().where("count > 1")
    blocks = F.ceil(F.col("count") / ANCHOR_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least("own", j), F.greatest("own", j)))
    groups = (
        copies.join(shared.hint("merge"), "anchor")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("fingerprint", "anchor", F.explode(pairs).alias("pair"))
        .groupBy("anchor", "pair")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
        .where(F.size("values") > 1)
    )
    return groups.select(F.inline(linked("values"))).distinct()


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct ``fingerprint`` with its group.

    ``component_id`` is the smallest ``doc_id`` it is linked to and ``root`` a fingerprint that
    stands for the group. ``prints`` has one row per document (``doc_id``, ``fingerprint``).
    Links are followed through any number of documents. A null ``doc_id`` takes part in
    linking; where a group has no other id, its ``component_id`` is null.
    """
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(values, max_bits))
    rooted = values.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest.hint("merge"), "root").select("fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns are returned as they came. Where several rows of a group share that id, the
    smallest fingerprint and then the smallest row in column order stays. Groups without any
    id keep a row by the same rule.
    """
    name, keep_id, keep_print, copies = (free_name(docs, n) for n in ("fingerprint", "keep_id", "keep_print", "copies"))
    marked = stored(with_fingerprint(docs, name, shingle_words), "fingerprinted")
    prints = marked.select("doc_id", F.col(name).alias("fingerprint"))
    named = prints.join(near_duplicate_groups(prints, max_bits).hint("merge"), "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    rows = named.groupBy("root", "doc_id", "fingerprint").agg(F.count("*").alias("rows"))
    keepers = rows.groupBy("root", "doc_id").agg(F.min(F.struct("fingerprint", "rows")).alias("keep"))
    keepers = stored(
        keepers.select(F.col("doc_id").alias(keep_id), F.col("keep.fingerprint").alias(keep_print), F.col("keep.rows").alias(copies)), "keepers"
    )
    kept = marked.join(keepers.hint("merge"), F.col("doc_id").eqNullSafe(F.col(keep_id)) & (F.col(name) == F.col(keep_print)))
    row = F.min(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row")
    repeated = kept.where(F.col(copies) > 1).groupBy(keep_id, keep_print).agg(row).select("row.*")
    return kept.where(F.col(copies) == 1).select(*[F.col(f"`{c}`") for c in docs.columns]).union(repeated)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and near-duplicate group."""
    prints = stored(with_fingerprint(documents(spark, data_dir)).select("doc_id", "fingerprint"), "prints")
    groups = near_duplicate_groups(prints)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups.hint("merge"), "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
