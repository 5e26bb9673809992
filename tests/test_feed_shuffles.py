"""The price feed is moved no more often than its scans need, and combined before that where it can be."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tablewright.operators.sequence import hot_keys
from tablewright.plans import anomalies as M
from tablewright.plans.prices import late_updates, replay_late_updates
from tablewright.sources.tables import APPS, PRICE_UPDATES
from tablewright.streaming import feed as S


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _feed(spark, rows):
    """Made-up updates (seq, App, price, second, seconds until arrival)."""
    start = F.lit("2024-03-01").cast("timestamp_ntz")
    df = spark.createDataFrame(rows, "seq long, App string, price string, at int, delay int")
    times = [start + F.make_interval(secs=s) for s in (F.col("at"), F.col("at") + F.col("delay"))]
    return df.select("seq", "App", F.col("price").cast("decimal(4,2)").alias("NewPrice"), times[0].alias("UpdatedTime"), times[1].alias("ArrivedTime"))


def test_sessions_in_batches_equal_a_plain_scan(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("aaab"), rng.choice(["1.00", "2.00", None]), rng.randrange(0, 400_000, 100), 0) for i in range(600)]
    batches = [_feed(spark, rows[i::3]) for i in range(3)]
    state = spark.createDataFrame([], S.SESSION_STATE)
    assert _shuffles(S.session_batch(batches[0], state)) == 2
    for batch in batches:
        state = spark.createDataFrame(S.session_batch(batch, state).collect(), S.SESSION_STATE)
    want = []
    for app in "ab":
        last = None
        for _, _, price, at, _ in sorted((r for r in rows if r[1] == app), key=lambda r: r[3]):
            if last is None or at - last > 1800:
                want.append([app, at, at, 0, set()])
            last = want[-1][2] = at
            want[-1][3] += 1
            want[-1][4] |= {price} - {None}
    start = dt.datetime(2024, 3, 1)
    got = [[r.App, (r.session_start - start).total_seconds(), (r.session_end - start).total_seconds(), r.updates, set(map(str, r.prices))] for r in state.collect()]
    assert sorted(got, key=lambda r: r[:2]) == want and len(want) > 20


def test_the_price_model_moves_the_counts_once(spark):
    counts, listings = spark.createDataFrame([], M.COUNTS_SCHEMA), spark.createDataFrame([], APPS)
    assert _shuffles(M.learn_price_model(listings, counts)) == 2  # the counts and the listings


def test_only_keys_with_over_a_thousandth_of_the_rows_are_hot(spark):
    df = spark.range(9000).select(F.when(F.col("id") < 100, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 3000)).alias("k"))
    assert hot_keys(df, "k") == ["hot"]


def test_one_scan_gives_both_logs(spark, tmp_path):
    base = spark.createDataFrame([("a", "5.00")], "App string, Price string").withColumn("Price", F.col("Price").cast("decimal(4,2)"))
    feed = _feed(spark, [(1, "a", "1.00", 0, 0), (2, "a", "2.00", 60, 9000), (3, "a", "1.00", 120, 0), (4, "a", "3.00", 180, 0)])
    assert feed.schema.names == PRICE_UPDATES.names
    got = replay_late_updates(base, feed, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.late, str(r.logged_old_price), str(r.replayed_old_price), r.effect) for r in got] == [
        (2, True, "None", "1.00", "added"), (3, False, "None", "2.00", "added"),
    ]
    log = spark.read.parquet(str(tmp_path / "replayed_price_log")).orderBy("seq").collect()
    assert [(r.seq, str(r.logged_old_price), str(r.OldPrice)) for r in log] == [(1, "5.00", "5.00"), (2, "None", "1.00"), (3, "None", "2.00"), (4, "1.00", "1.00")]


def test_only_late_updates_are_freed_of_repeats(spark):
    rows = [(1, "a", "1.00", 0, 500), (2, "a", "2.00", 60, 0), (3, "b", "1.00", 0, 500)]
    late = late_updates(_feed(spark, rows * 3))
    assert [r.seq for r in late.collect()] == [1]
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Window ") :].split("Aggregate")[0]
    assert "Relation" in below or "RDD" in below  # the scan reads the updates as they come
