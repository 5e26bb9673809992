"""Corpus operators against plain versions on small tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import chat_threads, common, components, fingerprints, licenses, mixing, near_dedup, packing, pii, quality_rules, sharding, token_files
from tablewright.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, counts string"
rng = random.Random(5)
WORDS = ["sea", "blue", "river", "stone", "the", "of", "Élan", "naïve", "42", "wind,", "tree."]


def _text(n):
    return " ".join(rng.choices(WORDS, k=n))


BASE = _text(400)
ROWS = [
    (1, BASE, "en", "a"),
    (2, BASE + " end", "en", "a"),
    (3, BASE, None, None),
    (3, BASE, None, None),
    (4, None, "en", "b"),
    (5, "", None, "b"),
    (None, " \n\t ", "de", None),
    (6, "one", "de", "c"),
    (7, _text(30_000), "fr", "c"),
    *[(i, _text(rng.randint(1, 200)), "en", rng.choice("abc")) for i in range(8, 40)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, None if r[1] is None else len(r[1]), "clash") for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer(name):
    parts = ["a", "B", "é", "\u0301", " ", "  ", "\n", "\x00", "\x01", "\x1c", "!", ",", "'s", "'S", "12", "<|endoftext|>", "中", "Σ", "İ", "\x85", "\u1680", "\u2003", "\u2028", "\u3000", "\u200b", "\xad", "word.", " It"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + ["ab" * 20_000, "\t" * 20_000, "x" + " " * 1_000_000 + "y", " The Nation's 1,000 unhappiest re-elections" * 50]
    plain = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
    encoder = TextEncoder(tokenizer_path(name))
    for text, want in zip(texts, plain):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids, text[:50]


def test_repeated_words_by_hand():
    words = [b"a", b"b", b"a", b"b", b"a", b"b", b"a", b"c"]
    runs = [tuple(words[i : i + 5]) for i in range(4)]
    covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    assert quality_rules.repeated_words(words) == len(covered) == 7
    assert quality_rules.text_counts("a#b é\n\na#b é\nx".encode()) == (5, 9, 2, 1, 0, 3, 0, 0)


def test_cutoffs_hold_the_risk(spark):
    rows = [(i, "en", 0 if i % 100 else 12) for i in range(4000)] + [(i, "xx", 5) for i in range(4000, 4010)]
    scored = spark.createDataFrame(rows, "doc_id long, stratum string, score int")
    labels = scored.select("doc_id", F.lit(1).alias("quality"))
    cut = {r.stratum: r.cutoff for r in quality_rules.select_cutoffs(scored, labels, 0.02, 0.05).collect()}
    assert cut == {"en": 0}  # 1% rejected is provably under 2%; ten documents prove nothing
    strict = quality_rules.select_cutoffs(scored, labels, 0.01, 0.05).collect()
    assert [(r.stratum, r.cutoff) for r in strict] == [("en", 12)]
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_near_duplicates_equal_all_pairs(docs):
    prints = near_dedup.with_fingerprint(docs).select("doc_id", "fingerprint").cache()
    got = {r.fingerprint: r.component_id for r in near_dedup.near_duplicate_groups(prints).collect()}
    values = list(got)
    group = {v: {v} for v in values}
    for a in values:
        for b in values:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
    ids = {v: [r.doc_id for r in prints.collect() if r.fingerprint == v and r.doc_id is not None] for v in values}
    assert got == {v: min(i for x in group[v] for i in ids[x]) for v in values}


def test_documents_sharing_an_id_stay_unless_alike(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(200)) for w in ("sun", "rock", "fish"))
    rows = [(None, one, "a"), (None, other, "b"), (None, other, "a"), (5, one + " end", "c"), (7, third, "d"), (7, third, "d"), (7, "few words", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], rows[3], rows[4], rows[6]], key=str)


def test_links_span_a_dense_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "ANCHOR_BLOCK", 8)
    centre = rng.getrandbits(63)
    values = {centre} | {centre ^ (1 << i) for i in range(60)} | {centre ^ (1 << i) ^ (1 << (i + 1)) ^ 1 for i in range(2, 50)}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long").withColumn("doc_id", F.col("fingerprint"))
    assert near_dedup.near_duplicate_groups(df).select("component_id").distinct().count() == 1


def test_links_count_the_top_bit(spark):
    top, value = -(1 << 63), 0x0123456789ABCDEF
    for others in (0, 1, 1 << 62, 1 | 1 << 40, 1 << 62 | 1 << 33):
        df = spark.createDataFrame([(value,), (value ^ top ^ others,)], "fingerprint long")
        assert near_dedup.fingerprint_links(df).count() == 1
    df = spark.createDataFrame([(value,), (value ^ top ^ 0b111,)], "fingerprint long")
    assert near_dedup.fingerprint_links(df).count() == 0


def test_personal_data_and_redaction(spark):
    rows = [
        (1, "mail a.b@c.org_x@y.de now 10.0.0.256 or 10.0.0.25, é +1 (555) 010-2000 and 4111 1111 1111 1111."),
        (2, 'password=hunter2hunter pwd: 0f44d48ffab2b14b64 "x"'),
        *[(i, f"password={i:04x}f44d48ffab2b14b64 note: ordinary{i} word") for i in range(3, 20)],
        (20, None),
        (21, "1" * 20_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = pii.trusted_labels(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    assert [r.label for r in labels.collect()] == ["password"]
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[1] == "mail <EMAIL><EMAIL> now 10.0.0.256 or <IP>, é <PHONE> and <CARD>."
    assert clean[2].startswith("password=<SECRET> pwd") and clean[3].endswith("ordinary3 word")
    assert clean[20] is None and clean[21] == "1" * 20_000


def test_mix_reaches_targets_and_reruns_agree(docs):
    first, again = (mixing.mix_documents(docs).groupBy("source", "doc_id").count().collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again))
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"), F.xxhash64("doc_id", "text").alias("hash"))
    mixed, _ = mixing.with_copies(sized.cache())
    total, open_sizes = {}, {}
    for r in mixed.collect():
        taken, _ = total.get(r.source, (0, 0))
        total[r.source] = (taken + r["size"] * r.copies, r.target)
        assert 0 <= r.copies <= 3
        if r.copies < 3 and r["size"] and r.doc_id != 3:  # two equal rows, taken together
            open_sizes.setdefault(r.source, []).append(r["size"])
    assert sum(t for _, t in total.values()) == pytest.approx(mixed.agg(F.sum("size")).first()[0])
    for source, (taken, target) in total.items():
        # no further copy of any document fits
        assert 0 <= target - taken + 1e-6 < min(open_sizes.get(source, [float("inf")])) + 1


def test_best_fill_equals_all_choices():
    for _ in range(200):
        sizes = rng.sample(range(1, 40), 4)
        counts, room = [rng.randint(1, 3) for _ in sizes], rng.randint(0, 90)
        sums = {0}
        for size, count in zip(sizes, counts):
            sums = {s + k * size for s in sums for k in range(count + 1)}
        take = mixing.best_fill(sizes, counts, room)
        assert all(t <= c for t, c in zip(take, counts))
        assert sum(t * s for t, s in zip(take, sizes)) == max(s for s in sums if s <= room)


def test_shards_are_even_and_gapless(docs):
    many = docs.select("doc_id", "text", F.explode(F.sequence(F.lit(0), F.lit(49))).alias("k")).where("length(text) < 5000 or text is null")
    many = many.select((F.coalesce("doc_id", F.lit(0)) * 50 + F.col("k")).alias("doc_id"), "text").cache()
    rows = sharding.shard_documents(many, shards=4, piece_bytes=40_000).select("*", sharding.document_bytes().alias("b")).collect()
    size = [sum(r.b for r in rows if r.shard == s) for s in range(4)]
    assert max(size) < 1.05 * min(size) and len(rows) == many.count()
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_small_groups_of_equal_texts_stay_together(spark):
    # made-up copies: two to five of each text, and one text that fills more than a shard
    texts = [(f"{i} " * 40, 2 + i % 4) for i in range(1500)] + [("large " * 30, 2500)]
    rows = [(n * 10_000 + k, t) for n, (t, copies) in enumerate(texts) for k in range(copies)]
    sharded = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).cache()
    split = sharded.groupBy("text").agg(F.count_distinct("shard").alias("shards")).where("shards > 1").collect()
    assert [r.text[:5] for r in split] == ["large"]
    sizes = [r.b for r in sharded.groupBy("shard").agg(F.sum(sharding.document_bytes()).alias("b")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_packing_fills_sequences(docs):
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    bins = packing.improve(packing.best_fit(lengths, 100), lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(3000)) and max(sum(lengths[i] for i in b) for b in bins) <= 100
    # two sequences of 60 and 40 + 50: swaps and moves bring four half-filled ones together
    assert len(packing.improve([[0, 1], [2], [3]], [30, 30, 40, 60], 100)) == 2
    rows = packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER)).collect()
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 2048 and len({r.doc_id for r in rows}) == 40


def test_license_phrases_and_templates(spark):
    texts = [
        "x CC-BY y\nThis is LICENSED under the Apache License, Version 2.0. ok",
        "cc bye; all rights\nreserved all, rights reserved",
        "the apache license version of 2 0 is not under this",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(docs).collect()}
    assert got[0] == (15, 1, 1, 1, "cc-by", "apache,cc-by", 1.0)
    assert got[1] == (8, 2, 2, 5, "reserved", "reserved", 1.0)
    assert got[2][5] == "" and got[3] == (0, 0, None, None, "", "", 0.0)


def test_replies_are_threaded_and_unquoted(spark):
    rows = [(1, 0, "user", "How  deep?\nTell me"), (1, 1, "assistant", "> how deep?\nVery"), (1, 2, "user", ">> How deep?\n> Very\nThanks"), (1, 3, "user", None), (None, 0, None, "> x")]
    got = {(r.conv_id, r.turn): r for r in chat_threads.thread_messages(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert [got[1, t].reply_to for t in range(4)] == [None, 0, 1, None]
    assert [got[1, t].thread for t in range(4)] == [0, 0, 0, 3] and got[1, 2].depth == 2
    assert got[1, 2].text == "Thanks" and got[1, 1].record == "<|assistant|>\nVery" and got[None, 0].text == ""


def test_token_files_round_trip(spark, docs, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 5000)
    path = tokenizer_path(token_files.TOKENIZER)
    token_files.write_token_files(docs, str(tmp_path / "t"), path)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id or 0 for r in rows] == sorted(r[0] or 0 for r in ROWS)
    encoder, at = TextEncoder(path), 0
    text = {r[0]: r[1] or "" for r in ROWS}
    for r in rows:
        assert r.start == at and r.ids == encoder.encode(text[r.doc_id]) + b"\x01\0\0\0"
        at += r.n_tokens
    token_files.write_token_files(empty, str(tmp_path / "e"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_decoding_starts_at_any_checkpoint(monkeypatch):
    monkeypatch.setattr(token_files, "LANES", 8)
    monkeypatch.setattr(token_files, "CHECKPOINT_STEPS", 16)
    ids = np.random.default_rng(3).zipf(1.3, 5003).clip(max=900).astype("<u2")
    table = token_files.FrequencyTable({int(i): int(n) for i, n in zip(*np.unique(ids, return_counts=True))})
    block = token_files.encode_block(ids, table)
    for first in range(len(block[3])):
        assert (token_files.decode_block(table, len(ids), *block, first, first + 2) == ids[first * 128 : (first + 2) * 128]).all()


def test_prefix_hashes_compare_spans(docs):
    a, b = "xxabcabcé", "abcabcéyy"
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    for i in range(len(a)):
        for j in range(len(b)):
            want = next((k for k in range(10) if a[i + k : i + k + 1] != b[j + k : j + k + 1] or i + k >= len(a)), 0)
            assert x.common_extension(i, y, j) == want
    rows = fingerprints.compare_with_next(docs).collect()
    order = sorted(((r[0] is None, -(r[0] or 0), r[1] or "") for r in ROWS))
    texts = [t for *_, t in order]
    want = sorted(fingerprints.edited(t, texts[(i + 1) % len(texts)]) for i, t in enumerate(texts))
    assert sorted(r.edited_text for r in rows) == want
    split = fingerprints.with_next(docs, part_rows=7).groupBy("part", "place").count().collect()
    assert sum(r["count"] for r in split if r.place == 0) == len(ROWS)


def test_odd_and_empty_tables(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    jobs = [
        lambda d: quality_rules.keep_good(d, labels),
        near_dedup.drop_near_duplicates,
        pii.redact,
        mixing.mix_documents,
        sharding.shard_documents,
        licenses.scan_licenses,
        fingerprints.compare_with_next,
        lambda d: packing.pack_documents(d, tokenizer_path(packing.TOKENIZER)),
    ]
    for job in jobs:
        assert job(empty).count() == 0
    for job in jobs[:4]:
        assert job(docs).columns == docs.columns
    assert near_dedup.drop_near_duplicates(docs).where("doc_id in (1, 2, 3)").count() == 1


def test_near_duplicate_groups_broadcast_no_table(spark, monkeypatch):
    plans = []

    def recorded(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return common.stored(df, job)

    monkeypatch.setattr(near_dedup, "stored", recorded)
    monkeypatch.setattr(components, "stored", recorded)
    prints = spark.createDataFrame([(i, i // 2 * 1_000_003 + i % 2) for i in range(40)], "doc_id long, fingerprint long")
    recorded(near_dedup.near_duplicate_groups(prints), "groups")
    texts = spark.createDataFrame([(i, f"made up text {i // 2}") for i in range(40)], "doc_id long, text string")
    recorded(near_dedup.drop_near_duplicates(texts), "kept")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_growing_tables_are_not_broadcast(spark, monkeypatch):
    plans = {}

    def recorded(df, job):
        plans.setdefault(job, []).append(df._jdf.queryExecution().executedPlan().toString())
        return common.stored(df, job)

    for module in (quality_rules, pii, mixing):
        monkeypatch.setattr(module, "stored", recorded)
    # made-up texts with made-up passwords
    rows = [(i, f"password=made{i}up{i} " + "word " * (10 + i), "en", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    quality_rules.keep_good(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    recorded(pii.trusted_labels(docs), "trusted_labels")
    mixing.mix_documents(docs)
    for job in ("cutoffs", "label_trust", "filled"):  # the jobs that join labels, values and documents
        assert any("SortMergeJoin" in plan for plan in plans[job]), job
        assert not any("BroadcastExchange" in plan for plan in plans[job]), job
