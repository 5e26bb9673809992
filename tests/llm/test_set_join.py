"""The set-similarity join against comparing all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import set_join
from tablewright.llm.word_hashes import WordHashes


def _shingles(text):
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def _components(rows, percent=90):
    """The smallest id linked to each row, by comparing every two sets."""
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group]
    return sorted(((r[0], len(s), i if s else r[0]) for r, s, i in zip(rows, sets, ids)), key=str)


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _rows(rng):
    texts = [None, "", " \t", "One", "one", "one two", "Ähre ähre", "a b c", "a b  C", "x " * 5000]
    for length in (9, 11, 12, 30, 100, 400, 3000):
        base = " ".join(f"w{rng.randrange(length * 3)}" for _ in range(length))
        texts += [base, base, *[_edited(rng, base, rng.randint(0, 1 + length // 40)) for _ in range(25)]]
        texts += [base.rsplit(" ", n)[0] for n in range(1, 8)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, "lost id"), (3, texts[3])]


@pytest.mark.parametrize("block", [4096, 7])
def test_join_equals_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK_SETS", block)
    rows = _rows(random.Random(block))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, root string, size int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, set_join.similar_documents(spark, str(tmp_path)).collect()), key=str)
    assert got == _components(rows)


def test_linked_sets_share_a_key():
    rng, words = random.Random(1), WordHashes()
    for documents in (10, 10**6, 10**12):
        bands = set_join.Bands(documents, 90)
        for _ in range(400):
            size = rng.choice([9, 10, 12, 15, 40, 150, 1000])
            a = np.sort(np.array([rng.getrandbits(64) for _ in range(size)], np.uint64))
            allowed = set_join.most_differences(size, size, 90)
            gone = rng.randint(0, size // 10)
            b = np.delete(a, rng.sample(range(size), gone))
            extra = rng.randint(0, max(0, allowed - gone))
            b = np.sort(np.concatenate((b, np.array([rng.getrandbits(64) for _ in range(extra)], np.uint64))))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared) and gone + extra:
                assert len(np.intersect1d(bands.keys(a), bands.keys(b)))
    assert len(set_join.shingle_set(b"a b c a b c", words)) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert set_join.similar_sets(docs).count() == 0


def test_shingles_move_twice(spark):
    """To their text's places and on to the groups, however small the tables are."""
    places = spark.range(4).selectExpr("id AS set_id", "id AS text_hash", "1L AS meeting", "0 AS block")
    texts = spark.range(8).select((F.col("id") % 4).alias("text_hash"), F.lit(np.arange(3, dtype=np.uint64).tobytes()).alias("shingles"))
    links = set_join._links(places, texts, ["meeting", "block"], 90)
    assert links.count() == 3
    plan = links._jdf.queryExecution().sparkPlan().toString() + links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
