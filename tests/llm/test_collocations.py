"""Phrase counts and scores against a plain version; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablewright.llm import collocations, slot_marks


def _plain(rows, least, top, covered):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in frequent.items():
        if len(words) == 2 and any(q[0] == lang and len(q) == 4 and tuple(words) in (q[1:3], q[2:4]) and 100 * b >= covered * a for q, b in frequent.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (left * right), k, left, right) for left, right, k in cuts)
        found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        ranked += [(lang, rank, *f[1:]) for rank, f in enumerate(own[:top], 1)]
    return sorted(ranked)


def _texts(rng):
    words = ["new", "York", "CITY", "the", "of", "Élan", "été", "zu", "a_b", "\xa0", "und\x1c"]
    for _ in range(400):
        yield "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", " New York City "]) for _ in range(rng.randint(0, 60)))


@pytest.mark.parametrize(("burst", "limit", "step"), [(100_000, 1_500_000, 1_000_000), (20, 100, 7)])
def test_collocations_equal_a_plain_version(spark, monkeypatch, burst, limit, step):
    rng = random.Random(burst)
    monkeypatch.setattr(collocations.PhraseTrie.__init__, "__defaults__", (burst, limit))
    monkeypatch.setattr(collocations, "STEP", step)
    rows = [(rng.choice(["en", "en", "de", None, "und"]), t) for t in _texts(rng)] + [("fr", None), ("fr", ""), (None, "x y " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    for least, top, covered in ((10, 2000, 50), (3, 20, 80)):
        got = sorted(map(tuple, collocations.collocations(docs, least, top, covered).collect()))
        assert got == _plain(rows, least, top, covered)


def test_trie_counts_exactly_and_keeps_subtrees_together():
    rng = np.random.default_rng(2)
    phrases = [rng.zipf(1.5, 500).clip(max=99) << 42 | rng.integers(0, 9, 500) << 21 for _ in range(20)]
    trie, counts = collocations.PhraseTrie(burst=30, limit=200), Counter()
    runs = [run for part in phrases for run in trie.add(part)] + list(trie.leave_all())
    for found, n in runs:
        assert (np.diff(found) > 0).all()
        counts.update(dict(zip(found.tolist(), n.tolist())))
    assert counts == Counter(np.concatenate(phrases).tolist()) and len(trie.containers) > 3


def test_languages_of_a_task_share_its_memory():
    counters = [collocations.LanguageCounter(lang, np.full(1 << 24, 255, np.uint8)) for lang in ("en", "de", "fr")]
    hashes, got, expected = collocations.WordHashes(), Counter(), Counter()
    for start in range(0, 900, 30):
        for counter in counters:
            words = [b"w%d" % (i % 200) for i in range(start, start + 30)]
            runs = [*counter.add(words, hashes), *collocations.keep_within(counters, 300, 150)]
            assert sum(len(c.trie) for c in counters) <= 300 and sum(len(c.ids) for c in counters) <= 150
            expected.update((counter.lang, " ".join(w.decode() for w in words[i : i + k])) for k in (1, 2, 3) for i in range(31 - k))
            for run in runs:
                got.update({(r.lang, r.phrase): r.n for r in run.itertuples() if r.phrase})
    for run in (run for counter in counters for run in counter.finish()):
        got.update({(r.lang, r.phrase): r.n for r in run.itertuples() if r.phrase})
    assert got == expected


@pytest.mark.parametrize("least", [1, 10, 300])
def test_frequent_marks_add_up_over_tasks(spark, least):
    rng = np.random.default_rng(least)
    values = np.minimum(rng.zipf(1.3, 20_000), 1 << 26)
    marked = slot_marks.frequent_marks(spark.createDataFrame(pd.DataFrame({"v": values})).repartition(5), lambda frames: (f["v"].to_numpy() for f in frames), least)
    slot, n = np.unique(values, return_counts=True)
    assert (slot_marks.is_marked(marked, slot) == (n >= least)).all()
    assert np.bitwise_count(marked).sum() == (n >= least).sum()


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
