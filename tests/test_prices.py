"""Price audit, upsert, restore and feed reports against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.sequence import max_before_in_key, previous_in_key
from tablewright.plans import prices as P
from tablewright.sources.named_tables import NamedTables
from tablewright.sources.tables import apps, price_updates
from tests.oracle import assert_same, duck_rows

CASES = [
    (P.price_audit, P.PRICE_AUDIT_SQL),
    (P.apply_price_updates, P.APPLY_PRICE_UPDATES_SQL),
    (P.price_restore, P.PRICE_RESTORE_SQL),
    (P.price_restore_per_key, P.PRICE_RESTORE_PER_KEY_SQL),
    (P.restore_mismatches, P.RESTORE_MISMATCHES_SQL),
    (P.price_change_summary, P.PRICE_CHANGE_SUMMARY_SQL),
    (P.most_attacked_apps, P.MOST_ATTACKED_APPS_SQL),
    (P.price_changes_by_category, P.PRICE_CHANGES_BY_CATEGORY_SQL),
    (P.prices_as_of, P.PRICES_AS_OF_SQL),
    (P.late_price_updates, P.LATE_PRICE_UPDATES_SQL),
    (P.late_update_replay, P.LATE_UPDATE_REPLAY_SQL),
    (P.daily_price_versions, P.DAILY_PRICE_VERSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_each_day_is_readable_and_replaceable(spark, sf0001, tmp_path):
    P.daily_price_versions(spark, sf0001, str(tmp_path), "shop")
    tables, base, feed = NamedTables(spark, str(tmp_path)), apps(spark, sf0001), price_updates(spark, sf0001)
    days = tables.labels("shop")
    last, want = tables.read("shop", days[-1]), P.apply_price_updates(spark, sf0001)
    assert last.columns == base.columns and last.count() == base.count()
    assert last.exceptAll(want).isEmpty() and want.exceptAll(last).isEmpty()
    # the same days again, without any change after the first
    first = feed.where(F.to_date("UpdatedTime") == days[0])
    P.publish_daily_prices(tables, "shop", base, first)
    assert tables.labels("shop") == days and tables.read("shop", days[0]).count() == base.count()
    with tables.change() as change:
        change.drop("shop")
    assert tables.names() == []


def _feed_rows(n_hot=400, seed=7):
    import random

    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n_hot):
        app = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        # many updates share a second, and the hour borders are crossed often
        upd = t0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600, 7))
        arr = upd + dt.timedelta(seconds=rnd.choice([0, 0, 5, 4000, 20000]))
        rows.append((i, app, decimal.Decimal(rnd.randrange(0, 500)) / 100, upd, arr))
    return rows


def test_bucketed_lag_equals_window(spark):
    df = spark.createDataFrame(_feed_rows(), "seq long, App string, NewPrice decimal(4,2), UpdatedTime timestamp_ntz, ArrivedTime timestamp_ntz")
    got = previous_in_key(df, "App", ["UpdatedTime", "seq"], "NewPrice", F.date_trunc("hour", "UpdatedTime"), "p", "f")
    w = Window.partitionBy("App").orderBy("UpdatedTime", "seq")
    want = df.withColumn("p", F.lag("NewPrice").over(w)).withColumn("f", F.row_number().over(w) == 1)
    cols = ["seq", "p", "f"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_bucketed_running_max_equals_window(spark):
    df = spark.createDataFrame(_feed_rows(seed=3), "seq long, App string, NewPrice decimal(4,2), UpdatedTime timestamp_ntz, ArrivedTime timestamp_ntz")
    v = F.struct("UpdatedTime", "seq")
    got = max_before_in_key(df, "App", ["ArrivedTime", "seq"], v, F.date_trunc("hour", "ArrivedTime"), "m")
    w = Window.partitionBy("App").orderBy("ArrivedTime", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max(v).over(w))
    assert sorted(map(tuple, got.select("seq", "m").collect())) == sorted(map(tuple, want.select("seq", "m").collect()))


def test_audit_job_writes_tables(spark, sf0001, tmp_path):
    from tablewright.sources.tables import apps, price_updates

    run = P.run_price_audit(spark, apps(spark, sf0001), price_updates(spark, sf0001), str(tmp_path / "audit"))
    assert run.updated.count() == apps(spark, sf0001).count()
    assert run.rejected.where(F.col("NewPrice").isNotNull()).count() == 0
    assert spark.read.parquet(run.backup_path).count() == apps(spark, sf0001).count()


def test_per_key_restore_recovers_unique_names(spark, sf001):
    from tablewright.sources.tables import apps

    base = apps(spark, sf001)
    unique = base.groupBy("App").count().where("count = 1").select("App")
    restored = P.price_restore_per_key(spark, sf001).join(unique, "App").select("App", F.col("Price").alias("r"))
    orig = base.join(unique, "App").select("App", "Price")
    assert restored.join(orig, "App").where(F.col("r") != F.col("Price")).count() == 0


def test_prices_as_of_after_feed_equals_upsert(spark, sf001):
    late = P.prices_as_of(spark, sf001, as_of=dt.datetime(2030, 1, 1)).select("App", "Category", "Price")
    full = P.apply_price_updates(spark, sf001).select("App", "Category", "Price")
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck_rows(data_dir, "SELECT App, count(DISTINCT seq) FROM price_updates GROUP BY App")
    true = dict(rows)
    n = sum(true.values())
    got = {r.App: r.approx_updates for r in P.heavy_hitter_apps_approx(spark, data_dir).collect()}
    for app, c in true.items():
        if c >= 0.01 * n:
            assert app in got
        if c < 0.005 * n:
            assert app not in got
    for app, c in got.items():
        assert abs(c - true[app]) <= 0.005 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_distinct_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck_rows(
        data_dir,
        "SELECT CAST(UpdatedTime AS DATE), count(DISTINCT App), count(DISTINCT seq) FROM price_updates GROUP BY 1",
    )
    got = {r.day: r for r in P.distinct_apps_updated_daily_approx(spark, data_dir).collect()}
    assert len(got) == len(rows)
    for day, apps_n, updates in rows:
        r = got[dt.date.fromisoformat(day) if isinstance(day, str) else day]
        assert r.updates == updates
        assert math.isclose(r.approx_apps, apps_n, rel_tol=0.05)


def test_replay_of_one_late_update(spark, tmp_path):
    # made-up feed: the second update arrives last, after a later one was applied
    t = lambda minute: dt.datetime(2024, 3, 1, 12, minute)
    price = lambda x: decimal.Decimal(x)
    feed = [(1, "x", price("2.00"), t(1), t(1)), (2, "x", price("3.00"), t(2), t(9)), (3, "x", price("2.00"), t(3), t(3)), (4, "y", price("5.00"), t(1), t(1))]
    feed = spark.createDataFrame(feed, "seq long, App string, NewPrice decimal(4,2), UpdatedTime timestamp_ntz, ArrivedTime timestamp_ntz")
    base = spark.createDataFrame([("x", price("1.00")), ("x", price("1.00")), ("y", None)], "App string, Price decimal(4,2)")
    got = P.replay_late_updates(base, feed, str(tmp_path)).select("seq", "late", "logged_old_price", "replayed_old_price", "effect")
    want = [(2, True, None, price("2.00"), "added"), (3, False, None, price("3.00"), "added")]
    assert sorted(map(tuple, got.collect())) == sorted(want * 2)


def test_listings_are_joined_before_they_are_repeated_by_day(spark, sf0001):
    rows = P.daily_prices(apps(spark, sf0001), price_updates(spark, sf0001))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
