"""Event order ignores the session's time zone and is exact to the microsecond; means are ranked exactly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import mean_order
from tablewright.operators import sequence
from tablewright.plans.prices import price_change_log
from tablewright.sources.tables import PRICE_UPDATES
from tablewright.streaming.feed import SESSION_STATE, session_batch


def _feed(spark, updates):
    rows = [(i, "A", price, at, at) for i, (at, price) in enumerate(updates)]
    names = ["seq", "App", "NewPrice", "UpdatedTime", "ArrivedTime"]
    df = spark.createDataFrame(rows, "seq long, App string, NewPrice string, UpdatedTime timestamp_ntz, ArrivedTime timestamp_ntz")
    kinds = {f.name: f.dataType for f in PRICE_UPDATES.fields}
    return df.select(*[F.col(n).cast(kinds[n]) for n in names])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_change_log_across_a_clock_change(spark, zone):
    """Clocks in New York skip from 2:00 to 3:00 that night; the feed's times have no zone."""
    day = dt.datetime(2024, 3, 10)
    feed = _feed(spark, [(day.replace(hour=h, minute=m), p) for h, m, p in ((2, 30, "1.00"), (3, 10, "2.00"), (5, 0, "3.00"))])
    base = spark.sql("SELECT 'A' AS App, CAST(0 AS decimal(4,2)) AS Price")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = sorted((str(r.OldPrice), str(r.NewPrice)) for r in price_change_log(base, feed).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert log == [("0.00", "1.00"), ("1.00", "2.00"), ("2.00", "3.00")]


def test_a_gap_just_over_thirty_minutes_opens_a_session(spark):
    start = dt.datetime(2024, 3, 10, 12)
    exact = start + dt.timedelta(minutes=30)
    feed = _feed(spark, [(start, "1.00"), (exact, "2.00"), (exact + dt.timedelta(minutes=30, milliseconds=400), "3.00")])
    sessions = session_batch(feed, spark.createDataFrame([], SESSION_STATE)).collect()
    assert sorted(r.updates for r in sessions) == [1, 2]


def test_means_that_doubles_cannot_tell_apart(spark):
    n = 1_000_003
    rows = [(1, 100_000 * n + 1, n), (2, 100_000 * (n + 7) + 1, n + 7), (3, 200_000 * n + 2, 2 * n)]
    df = spark.createDataFrame(rows, "id int, total long, n long").withColumn("mean", mean_order(F.col("total"), F.col("n")))
    got = {r.id: tuple(r.mean) for r in df.collect()}
    assert got[1] > got[2] and got[1] == got[3]


def test_only_keys_with_many_rows_are_cut_by_the_minute(spark, monkeypatch):
    monkeypatch.setattr(sequence, "HOT_KEYS", 2)
    rows = [(f"k{i % 7 if i % 2 else i % 4 // 2}", i, i * 7919 % 300) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, i long, v long").withColumn("t", F.expr("timestamp_ntz '2024-03-01' + make_interval(0, 0, 0, 0, 0, cast(i as int))"))
    hot = sequence.hot_keys(df, "k")
    assert sorted(hot) == ["k0", "k1"]
    bucket = sequence.hot_bucket("k", hot, "t")
    counts = dict(df.groupBy("k").agg(F.count_distinct(bucket)).collect())
    assert {k: n for k, n in counts.items() if k not in hot} == {f"k{i}": 1 for i in range(2, 7)} and min(counts[k] for k in hot) > 100
    found = sequence.max_before_in_key(df, "k", ["t", "i"], F.col("v"), bucket, "before").select("i", "before")
    window = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, -1)
    assert sorted(found.collect()) == sorted(df.select("i", F.max("v").over(window)).collect())
