"""Likeness of texts with edits in several places."""

from __future__ import annotations

import random

import pytest

from tablewright.llm.fingerprints import PrefixHashes


def _like(a, b):
    return PrefixHashes(a).likeness(PrefixHashes(b))


def test_likeness_counts_all_common_spans():
    rng = random.Random(3)
    text, other = ("".join(rng.choices("abcdefghij é", k=1000)) for _ in range(2))
    changed = text[:5] + "X" + text[6:500] + "X" + text[501:990] + "X" + text[991:]
    assert _like(text, changed) == _like(changed, text) == pytest.approx(0.997)
    assert _like(text, text[500:] + text[:500]) == 1.0
    assert _like(text, other) < 0.01
    assert _like(text + text, text) == 0.5
    assert _like("one", "one two") == pytest.approx(3 / 7)
    assert _like("", "") == 1.0 and _like("", text) == 0.0
    assert _like("aaaa", "aaa") == 0.75
