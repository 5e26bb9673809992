"""Replies to repeated messages; all chat turns are made up for the tests."""

from __future__ import annotations

from tablewright.llm import chat_threads

SCHEMA = "conv_id long, turn int, role string, text string"


def test_quotes_of_a_repeated_text_link_to_the_latest(spark, monkeypatch):
    monkeypatch.setattr(chat_threads, "TURNS", 3)
    texts = ["Thanks", "> thanks\nWelcome", "Other", "Thanks", "> Thanks\nThanks", "More", "More", "x", "> Thanks\nYes", "> nobody said this"]
    rows = [(1, t, "user", text) for t, text in enumerate(texts)] + [(None, 0, "user", "Thanks"), (None, 1, "user", "> Thanks")]
    links = chat_threads.reply_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.turn, r.reply_to) for r in links) == [(1, 1, 0), (1, 4, 3), (1, 8, 4)]
