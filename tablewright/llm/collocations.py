"""Word pairs and triples that keep company more often than chance, per language.

Phrases are counted in a burst trie with hash containers: each container counts the phrases of
one range of prefixes and bursts into two when it grows too large. When a task's trie is full,
its largest subtree leaves as a sorted run, and Spark adds up the runs of all tasks.

Most neighbouring words never become a frequent phrase. A first pass over the texts counts
hashes of words and pairs and marks those frequent enough in a bitmap of fixed size; the trie
then counts only phrases whose words and pairs are all marked. Different phrases that share a
hash can only be marked too often, so no frequent phrase is lost, and all counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import documents, stored
from tablewright.llm.slot_marks import frequent_marks, is_marked, slots
from tablewright.llm.word_hashes import WordHashes, mix

LEAST_COUNT = 10
TOP = 2000
# A longer candidate with at least this share of a phrase's occurrences takes its place.
COVERED_PERCENT = 50

BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
# A packed phrase has this many bits for each word's id in its task; a trie takes this many words at once.
ID_BITS = 21
STEP = 1_000_000
# Phrases and words that a task keeps for all languages together.
TASK_PHRASES = 1_500_000
TASK_WORDS = 1_000_000


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with a line feed at every break between pieces."""
    raw = (text or b"").lower().translate(BREAKS).replace(b"\t", b" ").replace(b"\n", b" \n ")
    return [w for w in raw.split(b" ") if w]


def word_and_pair_slots(words: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word and of each pair of neighbours, given the words' hashes in order."""
    words = words + np.uint64(salt)
    return slots(mix(words)), slots(mix(mix(mix(words[:-1])) + words[1:]))


class PhraseTrie:
    """Counts of phrases packed into one integer each, a word id to a level.

    Packed phrases sort as a trie is walked, so a subtree is a range of them. ``starts`` holds
    the first phrase of each container's range.
    """

    def __init__(self, burst: int = 100_000, limit: int = TASK_PHRASES) -> None:
        self.burst, self.limit = burst, limit
        self.starts, self.containers = [0], [Counter()]

    def add(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count phrases; yields the subtrees that had to leave, each as sorted phrases and counts."""
        phrases = np.sort(phrases)
        parts = np.split(phrases, np.searchsorted(phrases, self.starts[1:]))
        for container, part in zip(self.containers, parts):
            container.update(part.tolist())
        for i in reversed(range(len(self.containers))):
            if len(self.containers[i]) > self.burst:
                self._burst(i)
        while len(self) > self.limit:
            yield self.leave_largest()

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def leave_largest(self) -> tuple[np.ndarray, np.ndarray]:
        return self._leave(max(range(len(self.containers)), key=lambda i: len(self.containers[i])))

    def _burst(self, i: int) -> None:
        """Split a container at the first word, or else the second, that halves it best."""
        phrases = np.sort(np.fromiter(self.containers[i], np.int64, len(self.containers[i])))
        middle = phrases[len(phrases) // 2]
        for level in (2 * ID_BITS, ID_BITS, 0):
            at = int(middle >> level << level)
            if at > phrases[0]:
                break
        upper = Counter({p: n for p, n in self.containers[i].items() if p >= at})
        self.containers[i] = Counter({p: n for p, n in self.containers[i].items() if p < at})
        self.starts.insert(i + 1, at)
        self.containers.insert(i + 1, upper)

    def _leave(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        items, self.containers[i] = self.containers[i], Counter()
        run = np.array(sorted(items.items()), np.int64).reshape(-1, 2)
        return run[:, 0], run[:, 1]

    def leave_all(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(len(self.containers)):
            yield self._leave(i)


def _run(lang: str, phrases: list[str], counts: np.ndarray | int) -> pd.DataFrame:
    return pd.DataFrame({"lang": pd.Series([lang] * len(phrases), dtype=object), "phrase": pd.Series(phrases, dtype=object), "n": counts})


class LanguageCounter:
    """Counts phrases of up to three words in one language's texts, in one task."""

    def __init__(self, lang: str, marked: np.ndarray) -> None:
        self.lang, self.marked = lang, marked
        self.salt = xxhash.xxh64_intdigest(lang.encode()) >> 1
        self.ids: dict[bytes, int] = {}
        self.trie, self.words = PhraseTrie(), 0

    def add(self, words: list[bytes], hashes: WordHashes) -> Iterator[pd.DataFrame]:
        for start in range(0, len(words), STEP):
            yield from self._add(words[start : start + STEP + 2], hashes)

    def _add(self, words: list[bytes], hashes: WordHashes) -> Iterator[pd.DataFrame]:
        """Count the phrases that start at the first ``STEP`` words."""
        one, two = (is_marked(self.marked, slot) for slot in word_and_pair_slots(hashes.of(words), self.salt))
        break_at = np.fromiter((w == b"\n" for w in words), bool, len(words))
        self.words += int((~break_at[:STEP]).sum())
        one &= ~break_at
        two &= one[:-1] & one[1:]
        kept = np.nonzero(one)[0]
        if len(self.ids) + len(kept) >= 1 << ID_BITS:
            yield from self.finish()
        # ids count from 1, so that a shorter phrase is a longer one's prefix with zeros
        ids = np.zeros(len(words), np.int64)
        ids[kept] = [self.ids.setdefault(words[i], len(self.ids) + 1) for i in kept.tolist()]
        first, second, third = ids << 2 * ID_BITS, ids << ID_BITS, ids
        kept, pairs = kept[kept < STEP], np.nonzero(two[:STEP])[0]
        triples = np.nonzero((two[:-1] & two[1:])[:STEP])[0]
        phrases = [first[kept], first[pairs] | second[pairs + 1], first[triples] | second[triples + 1] | third[triples + 2]]
        for run in self.trie.add(np.concatenate(phrases)):
            yield self._rows(*run)

    def _rows(self, phrases: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        names = list(self.ids)
        mask = (1 << ID_BITS) - 1
        levels = [(phrases >> 2 * ID_BITS).tolist(), (phrases >> ID_BITS & mask).tolist(), (phrases & mask).tolist()]
        text = [b" ".join(names[i - 1] for i in ids if i).decode(errors="replace") for ids in zip(*levels)]
        return _run(self.lang, text, counts)

    def shrink(self) -> pd.DataFrame:
        """The trie's largest subtree, which leaves."""
        return self._rows(*self.trie.leave_largest())

    def finish(self) -> Iterator[pd.DataFrame]:
        """All that is left, and the number of words under the empty phrase."""
        for run in self.trie.leave_all():
            yield self._rows(*run)
        yield _run(self.lang, [""], self.words)
        self.ids, self.words = {}, 0


def keep_within(counters: Collection[LanguageCounter], phrases: int, words: int) -> Iterator[pd.DataFrame]:
    """What has to leave so that all languages of a task together stay within these numbers."""
    while sum(len(c.trie) for c in counters) > phrases:
        yield max(counters, key=lambda c: len(c.trie)).shrink()
    while sum(len(c.ids) for c in counters) > words:
        yield from max(counters, key=lambda c: len(c.ids)).finish()


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with the words of some of their texts, a break after each text."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            words: list[bytes] = []
            for text in texts:
                words += split_words(text)
                words.append(b"\n")
                if len(words) > 500_000:
                    yield lang, words
                    words = []
            yield lang, words


def mark_frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the slots in which at least ``least`` words or pairs of one language fall."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        hashes = WordHashes()
        for lang, words in _batches(frames):
            hashed = hashes.of(words)
            inside = hashed != np.uint64(hashes[b"\n"])
            one, two = word_and_pair_slots(hashed, xxhash.xxh64_intdigest(lang.encode()) >> 1)
            yield np.concatenate((one[inside], two[inside[:-1] & inside[1:]]))

    return frequent_marks(texts, found, least)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and exact count ``n`` of every phrase of one to three words found ``least`` times.

    Each language's number of words stands under the empty phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    marked = texts.sparkSession.sparkContext.broadcast(mark_frequent(texts, least))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counters = WordHashes(), {}
        for lang, words in _batches(frames):
            if lang not in counters:
                counters[lang] = LanguageCounter(lang, marked.value)
            yield from counters[lang].add(words, hashes)
            yield from keep_within(counters.values(), TASK_PHRASES, TASK_WORDS)
        for counter in counters.values():
            yield from counter.finish()

    runs = texts.mapInPandas(count, "lang string, phrase string, n long")
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, covered: int = COVERED_PERCENT) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much more often than chance they occur.

    A phrase found ``a`` times is scored at its weakest cut into a first part, found ``l`` times,
    and a rest, found ``r`` times: a million times a*a/(l*r), rounded down. Ties go to the more
    frequent phrase, then to byte order. Phrases mostly found inside one longer phrase are left
    out. A null ``lang`` counts as ``und``; null and empty texts have no words. Counts are exact;
    products hold for phrases found up to 10^15 times.
    """
    counts = stored(count_phrases(docs, least), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).withColumnRenamed("n", "a").withColumn("words", words)
    inner = phrases.where("size(words) = 3").select("lang", F.explode(F.array(*[F.array_join(F.slice("words", i, 2), " ") for i in (1, 2)])).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("rest")),
    )
    cut = free.select("lang", "phrase", "a", F.inline(cuts))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    scored = scored.withColumns({"up": _exact("a") * _exact("a") * 1_000_000, "down": _exact("l") * _exact("r")})
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut"))
    found = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # first within parts of a language, so that no task sorts a whole one
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest 2,000 phrases of every language in ``documents``."""
    return collocations(documents(spark, data_dir))
