"""Labelled secrets in full length; all values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.llm import pii


def test_long_values_are_replaced_whole(spark):
    long = "eyJh0." * 1500
    rows = [(i, f"token={i:04x}f44d48ffab2b14b64 end") for i in range(20)] + [(20, f"token={long} end"), (21, f'token: "{long}" end')]
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[3] == clean[20] == "token=<SECRET> end" and clean[21] == 'token: "<SECRET>" end'


def test_long_addresses_are_seeds(spark):
    values = ["a@b.c", "a@b..c", "a@.b.c", "a@b", "a@b.", "a@.b", "a@b.c@d", "@b.c", "a@" + "." * 300_000 + "@"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    found = df.where(df.value.rlike(pii.SEED)).collect()
    assert sorted(r.i for r in found) == [0, 1, 2]


def test_counts_equal_plain_patterns(spark, tmp_path):
    texts = ["a@b.c, d@e.f and x@y.z", "from 10.0.0.1 to 10.0.0.256 or +1 (555) 010-2000", "4111 1111 1111 1111 a@b.c 1.2.3.4 5.6.7.8", "", None, "é a@b.c\na@b.c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(pii.personal_data(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(3, 0, 0, 0), (0, 1, 0, 1), (1, 2, 1, 0), (0,) * 4, (0,) * 4, (2, 0, 0, 0)]


def test_contexts_are_learned_from_running_text_and_json(spark):
    # made-up keys: known ones are long hex strings, the last two documents hold unknown forms
    keys = [f"{i:02x}f44d48ffab2b14b64c" for i in range(40)]
    rows = [(i, f"Hello, my account number is {k}. Flight number {i}00123 was late in {i}-2020-01") for i, k in enumerate(keys)]
    rows += [(100 + i, f'{{"api_key": "{k}", "room": "north{i}"}}') for i, k in enumerate(reversed(keys))]
    rows += [(200, "é my account number is ZX-99812-Q."), (201, '{"api_key": "plainsecret"}'), (202, "the number is 1234567 and flight number 7700123"), (203, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = {r.label for r in pii.trusted_labels(docs.select(F.coalesce("text", F.lit("")).alias("text"))).collect()}
    assert "api_key" in labels and "number is" in labels and not labels & {"room", "flight number", "late in"}
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[0] == "Hello, my account number is <SECRET>. Flight number 000123 was late in 0-2020-01"
    assert clean[200] == "é my account number is <SECRET>." and clean[201] == '{"api_key": "<SECRET>"}'
    assert clean[202].endswith("flight number 7700123") and clean[203] is None
