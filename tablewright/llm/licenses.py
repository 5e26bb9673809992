"""Scanning documents for licence notices with an exact set-similarity join.

A block matches a template when it contains at least ``CONTAINMENT`` of the template's
distinct words. Every line is a block, and so is every run of words in a series of
overlapping runs that go on across line breaks, so a notice is found however it is
wrapped. Blocks are joined to templates on words instead of comparing
each with each. Words are ordered from the rarest to the commonest in the corpus. If a
block and a template share enough words, then they share one among the first few of each in
that order (the prefix filter), far enough from the end of both for the rest to suffice
(the length and positional filters). Only those pairs are checked in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import documents, stored, text_or_empty

# ASCII letters and digits, and everything outside ASCII, make words. Texts are lower-cased first.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# Phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening or identifying words of common notices.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "licensed under the apache license 2 0"),
    ("apache", "released under the apache license"),
    ("apache", "distributed under the apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "licensed under the bsd license"),
    ("bsd", "released under the bsd license"),
    ("bsd", "distributed under the bsd license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("mit", "licensed under the mit license"),
    ("mit", "released under the mit license"),
    ("mit", "distributed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("reserved", "all rights reserved"),
)
CONTAINMENT = 0.9


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{SEPARATORS}]+")).cast("long")


def phrase_places(text: Column, phrase: str) -> Column:
    """How often a phrase's words stand consecutively in a lower-case text, and the first and last word it starts at."""
    words = phrase.split()
    pattern = rf"(?<![^{SEPARATORS}])" + rf"[{SEPARATORS}]+".join(words) + rf"(?![^{SEPARATORS}])"
    around = F.split(text, pattern, -1)
    first = _words(F.element_at(around, 1))
    last = _words(text) - _words(F.element_at(around, -1)) - len(words)
    found = F.struct((F.size(around) - 1).cast("long").alias("n"), first.alias("first"), last.alias("last"))
    return F.when(text.contains(words[0]) & text.rlike(pattern), found)


def word_blocks(texts: DataFrame, own: Column, longest: int) -> DataFrame:
    """``key`` and ``words``: the words of ``own`` in each line and in each run of words.

    A run is two neighbouring pieces of ``longest`` words, so any ``longest`` words that
    follow each other stand in one run.
    """
    known = lambda part: F.array_intersect(F.split(part, f"[{SEPARATORS}]+"), own)
    pieces = F.regexp_extract_all("text", F.lit(f"(?:[^{SEPARATORS}]++[{SEPARATORS}]*+){{1,{longest}}}+"), F.lit(0))
    # a step of its own, so that the words of each piece are looked up once for both its runs
    found = texts.select("key", F.transform(F.split("text", "\n"), known).alias("lines"), F.transform(pieces, known).alias("pieces"))
    pairs = F.arrays_zip(F.col("pieces").alias("a"), F.slice("pieces", 2, F.size("pieces")).alias("b"))
    runs = F.transform(pairs, lambda x: F.array_union(x["a"], F.coalesce(x["b"], F.array().cast("array<string>"))))
    return found.select("key", F.explode_outer(F.concat("lines", runs)).alias("words"))


def template_matches(texts: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Every ``key`` with a matching block: ``found`` (sorted distinct labels) and ``score`` (best containment).

    ``texts`` has ``key`` and ``text`` in lower case. No block and no template is left out.
    """
    word_sets = [(label, set(words.split())) for label, words in templates]
    needs = [math.ceil(containment * len(words) - 1e-9) for _, words in word_sets]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    own = F.array(*map(F.lit, vocabulary))
    # words outside every template can't add to an overlap, and a block needs enough of the others
    longest = max(len(words.split()) for _, words in templates)
    blocks = stored(word_blocks(texts, own, longest).where(F.size("words") >= min(needs)), "blocks")
    frequency = {r["word"]: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    prefixes = []
    for (label, words), need in zip(word_sets, needs):
        ranked = sorted(words, key=order.index)
        members = F.array(*map(F.lit, ranked)).alias("template")
        for place, word in enumerate(ranked[: len(ranked) - need + 1]):
            prefixes.append(F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(label).alias("label"), F.lit(need).alias("need"), members))
    index = texts.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    ordered = blocks.select("key", F.array_intersect(F.array(*map(F.lit, order)), "words").alias("words"))
    placed = ordered.select("key", "words", F.posexplode("words").alias("at", "word"))
    # the shared word and what follows it in both must reach the needed overlap
    enough = F.least(F.size("words") - F.col("at"), F.size("template") - F.col("place")) >= F.col("need")
    pairs = placed.join(F.broadcast(index), "word").where(enough)
    overlap = F.size(F.array_intersect("words", "template"))
    matched = pairs.withColumn("overlap", overlap).where("overlap >= need")
    return matched.groupBy("key").agg(
        F.sort_array(F.collect_set("label")).alias("found"), F.max(F.col("overlap") / F.size("template")).alias("score")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: words, phrase places and the labels of phrases and templates.

    A null text is empty. Documents equal in id and text get equal results.
    """
    texts = docs.select("doc_id", F.lower(text_or_empty()).alias("text")).withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    places = [phrase_places(F.col("text"), p).alias(f"p{i}") for i, p in enumerate(PHRASES)]
    based = texts.select("doc_id", "key", _words(F.col("text")).alias("n_words"), *places)
    each = [F.col(f"p{i}") for i in range(len(PHRASES))]
    labels = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for p, label in zip(each, PHRASES.values())]))
    based = based.select(
        "doc_id",
        "key",
        "n_words",
        sum((F.coalesce(p["n"], F.lit(0)) for p in each), F.lit(0).cast("long")).alias("n_base"),
        F.least(*[p["first"] for p in each]).alias("first_word"),
        F.greatest(*[p["last"] for p in each]).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base"),
    )
    found = template_matches(texts.select("key", "text")).select(F.col("key").alias("found_key"), "found", "score")
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return based.join(found, F.col("key").eqNullSafe(F.col("found_key")), "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.coalesce("score", F.when(F.col("n_base") > 0, 1.0).otherwise(0.0)).alias("score"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and template matches of every document."""
    return scan_licenses(documents(spark, data_dir))
