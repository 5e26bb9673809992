"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters is kept for every i. From these arrays the hash of
any span follows in one step, so two spans, of one text or of two, are compared without
reading them, and the longest common extension from two places is found by binary search.
Two moduli are used together, which makes an accidental match about one in 10^18.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.common import documents, stored, text_or_empty

MODULI = (2147483647, 2147483629)
BASES = (1114313, 1532377)
# Shorter spans than this many code points are common to unrelated texts.
SPAN = 24
PART_ROWS = 10_000
# Parts beyond this number grow in rows instead; they are sorted on disk and read one document at a time.
MOST_PARTS = 10_000
_powers = [np.ones(1, np.uint64) for _ in MODULI]


def powers(which: int, n: int) -> np.ndarray:
    """The base's powers 0 to at least ``n``, each under its modulus; the table doubles as needed."""
    table, p = _powers[which], np.uint64(MODULI[which])
    while len(table) <= n:
        step = np.uint64(pow(BASES[which], len(table), MODULI[which]))
        table = _powers[which] = np.concatenate((table, table * step % p))
    return table


class PrefixHashes:
    """The prefix hashes of one text: ``sums[i]`` covers its first i code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length, self.sums = len(codes), []
        for k, modulus in enumerate(MODULI):
            p, sums = np.uint64(modulus), np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * powers(k, len(codes))[: len(codes)] % p, out=sums[1:])
            sums %= p
            self.sums.append(sums)

    def digest(self) -> str:
        """Length and both hashes of the whole text: equal for equal texts."""
        return f"{self.length:08x}" + "".join(f"{int(s[-1]):08x}" for s in self.sums)

    def same_span(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` code points from ``start`` equal those of ``other`` from ``other_start``."""
        if start + length > self.length or other_start + length > other.length:
            return False
        for k, p in enumerate(MODULI):
            own = int(self.sums[k][start + length]) - int(self.sums[k][start])
            its = int(other.sums[k][other_start + length]) - int(other.sums[k][other_start])
            # spans are weighted by where they start: bring the earlier one up to the later one
            shift = powers(k, abs(start - other_start))[abs(start - other_start)]
            own, its = (own, its * int(shift)) if start > other_start else (own * int(shift), its)
            if (own - its) % p:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from both places on are equal."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same_span(start, other, other_start, middle) else (low, middle - 1)
        return low

    def common_ending(self, other: PrefixHashes) -> int:
        low, high = 0, min(self.length, other.length)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.same_span(self.length - middle, other, other.length - middle, middle)
            low, high = (middle, high) if same else (low, middle - 1)
        return low

    def span_keys(self, top: int) -> np.ndarray:
        """The hash of the ``SPAN`` code points from every place on, comparable between texts up to ``top`` long."""
        keys, n = np.zeros(max(0, self.length - SPAN + 1), np.uint64), self.length - SPAN + 1
        if n > 0:
            for k, modulus in enumerate(MODULI):
                p = np.uint64(modulus)
                # spans are weighted by where they start: bring all to the same weight
                shifts = powers(k, top)[top - n + 1 : top + 1][::-1]
                keys = keys << np.uint64(31) | (self.sums[k][SPAN:] + p - self.sums[k][:n]) % p * shifts % p
        return keys.view(np.int64)

    def likeness(self, other: PrefixHashes) -> float:
        """The share of the longer text that both have in common, wherever it stands.

        A code point counts if it lies in a span of at least ``SPAN`` that the other text has
        too, or in what both have in common at the start or the end. The text with fewer of
        them decides, so that a passage one text repeats counts as often as both have it.
        """
        longest = max(self.length, other.length)
        if self.length == other.length and self.digest() == other.digest():
            return 1.0
        start, end = self.common_extension(0, other, 0), self.common_ending(other)
        own, its = self.span_keys(longest), other.span_keys(longest)
        return min(_covered(self.length, _among(own, its), start, end), _covered(other.length, _among(its, own), start, end)) / longest


def _among(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    return pd.Series(keys).isin(others).to_numpy()


def _covered(length: int, found: np.ndarray, start: int, end: int) -> int:
    """How many of ``length`` places lie in the first ``start``, the last ``end`` or a span from a ``found`` place on."""
    change = np.zeros(length + 1, np.int64)
    change[: len(found)] += found
    change[SPAN : SPAN + len(found)] -= found
    for at, by in ((0, 1), (start, -1), (length - end, 1), (length, -1)):
        change[at] += by
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def with_next(docs: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Documents in parts, each followed by the document after its last one.

    The order is by descending ``doc_id``, nulls last, then by text; the last document is
    followed by the first. Columns: ``part``, ``place`` (0, or 1 for the one that only
    follows), ``doc_id``, ``text``. Parts are ranges of ids of about ``part_rows`` rows.
    Only ids are read to find them, and one document per part is read again.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    parts = min(MOST_PARTS, max(1, -(-docs.count() // part_rows)))
    bounds = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        part = np.searchsorted(bounds, ids.fillna(0).astype("int64").to_numpy(), "right")
        return pd.Series(np.where(known, len(bounds) - part, len(bounds)), dtype="int32")

    parted = docs.withColumn("part", part_of("doc_id"))
    firsts = parted.groupBy("part").agg(F.max("doc_id").alias("first_id"), F.count("*").alias("rows"))
    everything = Window.partitionBy(F.lit(0)).orderBy("part")
    previous = F.coalesce(F.lag("part").over(everything), F.max("part").over(Window.partitionBy(F.lit(0))))
    firsts = stored(firsts.select("part", "first_id", previous.alias("after")), "firsts")
    same = (parted["part"] == F.col("first_part")) & parted["doc_id"].eqNullSafe(F.col("first_id"))
    heads = parted.join(F.broadcast(firsts.withColumnRenamed("part", "first_part")), same)
    heads = heads.groupBy("after").agg(F.min("text").alias("text"), F.first("first_id").alias("doc_id"))
    return parted.select("part", F.lit(0).alias("place"), "doc_id", "text").unionByName(
        heads.select(F.col("after").alias("part"), F.lit(1).alias("place"), "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text ends with the start of the next document in place of its own last half.
    ``near_edited`` and ``near_next`` compare the document with its edited text and with the
    next document. A null text is empty; two empty texts are alike. Repeated rows follow
    each other and are compared like any others.
    """
    columns = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in columns.split(", ")]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = []
            for part, place, doc_id, text in frame.itertuples(index=False, name=None):
                hashes = PrefixHashes(text)
                if held and held[0] == part:
                    _, own_id, own, own_hashes = held
                    changed = edited(own, text)
                    its = PrefixHashes(changed)
                    near = own_hashes.likeness(its), own_hashes.likeness(hashes)
                    rows.append((own_id, len(own), changed, own_hashes.digest(), its.digest(), *near))
                held = None if place else (part, doc_id, text, hashes)
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64"})

    ordered = with_next(docs).repartition("part").sortWithinPartitions("part", "place", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInPandas(compare, columns)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and likeness figures of every document, with the digest of its edited text."""
    compared = compare_with_next(documents(spark, data_dir))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
