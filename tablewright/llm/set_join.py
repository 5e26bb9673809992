"""Documents that share nearly all of their word shingles, found by an exact set-similarity join.

The universe of shingle hashes is cut into equal segments. Two sets that differ in few
shingles can't differ in every segment: with one segment more than the differences allowed,
at least one is equal in both, and a segment that may differ by one shingle counts for two.
So each set is indexed under a hash of its part in every segment, and, for segments that may
differ by one, also under that part's one-deletion neighbours. The number of segments follows
from the size of the sets, so sets are indexed per band of sizes, and those just above a band
in that band too. How many segments of each kind a band has is chosen by estimated cost.

Sets that meet in the index are compared exactly, group by group, on links that span each
group instead of all its pairs.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import documents, stored
from tablewright.llm.components import connected_components
from tablewright.llm.slot_marks import is_marked, marks, slot_column, slots
from tablewright.llm.word_hashes import WordHashes, mix, shingle_hashes

SHINGLE_WORDS = 3
PERCENT = 90
# Sets and shingles compared at once; larger groups are compared block by block.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 1 << 22


def shingle_set(text: bytes | None, words: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text; A-Z is lower-cased.

    A text of fewer words than a shingle is one shingle, one without words has none.
    """
    found = words.of((text or b"").lower().split())
    hashes = np.sort(shingle_hashes(found, min(width, max(len(found), 1))))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def most_differences(smaller: int, larger: int, percent: int) -> int:
    """Shingles in one of two linked sets of these sizes but not in both, at most."""
    return (100 - percent) * (smaller + larger) // (100 + percent)


class Bands:
    """Size bands, each with its number of exact segments and of segments that may differ by one.

    Sets below the first band link only with equal sets. The estimate behind the choice takes
    the square root of all documents to be loosely like a given one, sharing half of its
    shingles. A wrong estimate costs time but loses nothing.
    """

    def __init__(self, documents: int, percent: int) -> None:
        self.percent = percent
        low = next(s for s in range(1, 201) if most_differences(s, s * 100 // percent, percent))
        self.starts, self.segments = [low], []
        while self.starts[-1] < 1 << 31:
            low, high = self.starts[-1], self.starts[-1] * 5 // 4 + 1
            differences = most_differences(high - 1, (high - 1) * 100 // percent, percent)
            # around the cheapest mix: all exact, or up to all with one difference
            loose = np.unique(np.linspace(0, differences // 2 + 1, 50).astype(int))
            exact = np.maximum(differences + 1 - 2 * loose, 0)
            size = (low + high) / 2 / (exact + loose)
            entries = exact + loose * (1 + size)
            meetings = documents**0.5 * (exact * 0.5**size + loose * (1 + size) * 0.5 ** (size - 1))
            best = int(np.argmin(entries + meetings))
            self.segments.append((int(exact[best]), int(loose[best])))
            self.starts.append(high)

    def of(self, size: int) -> list[int]:
        """The band of a set, and the one below if smaller partners can lie there."""
        own = int(np.searchsorted(self.starts, size, "right")) - 1
        smallest = ceil(size * self.percent / 100)
        return [b for b in (own, own - 1) if b >= 0 and smallest < self.starts[b + 1]]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Index entries of a set: two linked, different sets have one in common."""
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles)))
        found = [np.zeros(0, np.uint64)]
        for band in self.of(len(shingles)):
            exact, loose = self.segments[band]
            segment = (shingles >> np.uint64(32)) * np.uint64(exact + loose) >> np.uint64(32)
            edges = np.searchsorted(segment, np.arange(exact + loose + 1, dtype=np.uint64))
            salt = mix(np.arange(exact + loose, dtype=np.uint64) + np.uint64(band << 32))
            whole = sums[edges[1:]] - sums[edges[:-1]] + salt
            rest = edges[exact]
            found += [mix(whole), mix(whole[segment[rest:].astype(np.int64)] - shingles[rest:])]
        return np.concatenate(found)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between places in ``sets`` that join what all links there join; fewer than sets.

    A set is compared with all others at once, by counting whom its shingles also belong to.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]

    def owners_of(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The owners of every shingle, one after the other, and where each shingle's begin."""
        own = np.concatenate([shingles[ends[p] - sizes[p] : ends[p]] for p in places])
        counts = np.bincount(own, minlength=shingles.max() + 1)
        return np.repeat(places, sizes[places])[np.argsort(own, kind="stable")], np.concatenate(([0], np.cumsum(counts)))

    links, rest, indexed = [], np.ones(len(sets), bool), len(sets)
    owners, first = owners_of(np.arange(len(sets)))
    for start in range(len(sets)):
        frontier = [start] if rest[start] else []
        rest[start] = False
        while frontier and rest.any():
            if 2 * rest.sum() < indexed:  # those reached already needn't be counted any more
                indexed = rest.sum()
                owners, first = owners_of(np.nonzero(rest)[0])
            at = frontier.pop()
            own = shingles[ends[at] - sizes[at] : ends[at]]
            counts = first[own + 1] - first[own]
            places = np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owners[places], minlength=len(sets))
            near = np.nonzero(rest & (100 * shared >= percent * (sizes[at] + sizes - shared)))[0]
            rest[near] = False
            links += [(at, int(x)) for x in near]
            frontier += near.tolist()
    return links


def _links(places: DataFrame, texts: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Spanning links ``a``, ``b`` of each group of ``places`` (``set_id``, ``text_hash``).

    ``texts`` has the ``shingles`` of each ``text_hash``, repeated where texts are. They are by far the
    largest data here, so they move twice only: to what is known of their text, and on to its groups.
    """

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        found = []
        for group in groups:
            ids = [m["set_id"] for m in group]
            pairs = spanning_links([np.frombuffer(m["shingles"], np.uint64) for m in group], percent)
            found.append([{"a": ids[a], "b": ids[b]} for a, b in pairs])
        return pd.Series(found)

    members = texts.groupBy("text_hash").agg(F.first("shingles").alias("shingles")).join(places.hint("merge"), "text_hash")
    groups = members.groupBy(*by).agg(F.collect_list(F.struct("set_id", "shingles")).alias("sets")).where("size(sets) > 1")
    return groups.select(F.inline(linked("sets")))


def _blocks(sets: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")


def compare_groups(places: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links that join all linked sets of each ``meeting``; ``places`` has ``set_id``, ``text_hash``, ``meeting``, ``size``.

    ``texts`` has the ``shingles`` of each ``text_hash``.

    A group over the block limits is first dealt into blocks at random, which joins most of
    what belongs together. Then every two blocks are compared whose sets aren't all joined
    already: sets joined with many others get blocks of their own for that.
    """
    sizes = places.groupBy("meeting").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"))
    dealt = places.join(sizes, "meeting").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    links = stored(_links(dealt, texts, ["meeting", "block"], percent), "set_links")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = connected_components(links)
    large = large.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "text_hash", "meeting", "size", F.coalesce("root", "set_id").alias("root")
    )
    joined = large.groupBy("meeting", "root").agg(_blocks(2 * F.count("*"), 2 * F.sum("size")).alias("own"), F.count("*").alias("n"), F.sum("size").alias("s"))
    # whoever fills less than half a block shares blocks with others, under no root
    home = joined.select("meeting", "root", F.when(F.col("own") > 1, F.col("root")).alias("home"), "n", "s")
    blocks = home.groupBy("meeting", "home").agg(_blocks(F.sum("n"), F.sum("s")).alias("blocks"))
    listed = blocks.select("meeting", "home", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = listed.select("meeting", F.col("home").alias("home2"), F.col("block").alias("block2"))
    name, name2 = F.struct(F.coalesce("home", F.lit(0)), "block"), F.struct(F.coalesce("home2", F.lit(0)), "block2")
    apart = (name <= name2) & ~F.coalesce(F.col("home") == F.col("home2"), F.lit(False))
    sides = F.array_distinct(F.array(F.struct("home", "block"), F.struct(F.col("home2").alias("home"), F.col("block2").alias("block"))))
    pairs = stored(listed.join(other, "meeting").where(apart).select("meeting", sides.alias("sides")), "block_pairs")
    pairs = pairs.withColumn("pair", F.monotonically_increasing_id()).select("meeting", "pair", F.inline("sides"))
    placed = large.join(home.select("meeting", "root", "home"), ["meeting", "root"]).join(
        blocks.withColumnRenamed("meeting", "m").withColumnRenamed("home", "h"), (F.col("meeting") == F.col("m")) & F.col("home").eqNullSafe(F.col("h"))
    )
    placed = placed.select("set_id", "text_hash", "m", "h", F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("b"))
    met = placed.join(pairs, (F.col("m") == F.col("meeting")) & F.col("h").eqNullSafe(F.col("home")) & (F.col("b") == F.col("block")))
    return links.union(stored(_links(met, texts, ["meeting", "pair"], percent), "set_links"))


def _fewer_meetings(entries: DataFrame) -> DataFrame:
    """``set_id`` and ``meeting``: where sets meet, after joining places that have a set in common.

    Sets under one key meet at the ``least`` of them. One round joins most places that nearly
    the same sets share; what it leaves apart is compared more than once.
    """
    first = entries.groupBy("set_id").agg(F.min("least").alias("first"))
    joined = entries.join(first, "set_id").groupBy("least").agg(F.min("first").alias("meeting"))
    return entries.join(joined, "least").select("set_id", "meeting").distinct()


def similar_sets(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``doc_id``, ``n_shingles``, ``set_id`` and ``root``.

    Documents with one ``root`` are linked, directly or through others; those without words
    have none. ``set_id`` is a 64-bit hash of the set: among a billion different sets, the
    chance that any two share one is 3%. Texts may be null, repeated or of any length.
    """
    bands, spark = Bands(docs.count(), percent), docs.sparkSession

    @F.pandas_udf("n_shingles long, set_id long, keys array<long>")
    def indexed(texts: pd.Series) -> pd.DataFrame:
        words, rows = WordHashes(), []
        for text in texts:
            shingles = shingle_set(text, words, width)
            set_id = int(mix(np.add.reduce(mix(shingles), keepdims=True)).view(np.int64)[0])
            rows.append((len(shingles), set_id, bands.keys(shingles).view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"])

    text = F.col("text").cast("binary")
    text_hash = F.xxhash64(text)
    sets = stored(docs.select("doc_id", text_hash.alias("text_hash"), indexed(text).alias("i")).select("doc_id", "text_hash", "i.*"), "shingle_sets")
    entries = sets.select("set_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most").drop("most")
    shared = stored(shared, "shared_keys")
    marked_keys = spark.sparkContext.broadcast(marks(shared.select(slot_column(F.col("key")).alias("slot"))))

    @F.pandas_udf("array<long>")
    def marked(keys: pd.Series) -> pd.Series:
        return pd.Series([k[is_marked(marked_keys.value, slots(k))] for k in keys])

    entries = sets.select("set_id", F.explode(marked("keys")).alias("key")).distinct()
    meetings = stored(_fewer_meetings(entries.join(shared, "key").select("set_id", "least").distinct()), "meetings")
    chosen = sets.join(meetings.select("set_id").distinct(), "set_id").groupBy("set_id")
    wanted = stored(chosen.agg(F.min("text_hash").alias("text_hash"), F.max("n_shingles").alias("size")), "wanted")
    marked_texts = spark.sparkContext.broadcast(marks(wanted.select(slot_column(F.col("text_hash")).alias("slot"))))

    @F.pandas_udf("binary")
    def shingles_of(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        words, chosen = WordHashes(), is_marked(marked_texts.value, slots(hashes.to_numpy()))
        return pd.Series([shingle_set(t, words, width).tobytes() if c else None for t, c in zip(texts, chosen)], dtype=object)

    texts = stored(docs.select(text_hash.alias("text_hash"), shingles_of(text, text_hash).alias("shingles")), "texts").where("shingles is not null")
    roots = connected_components(compare_groups(meetings.join(wanted, "set_id"), texts, percent))
    return sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", "set_id", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest ``doc_id`` it is linked to, itself included."""
    found = stored(similar_sets(documents(spark, data_dir)), "similar")
    smallest = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
