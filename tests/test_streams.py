"""Streaming jobs: equal to their batch statements, and unchanged by batch splits and restarts."""

from __future__ import annotations

import os

import pytest

from tablewright.plans import feed_streams as FS
from tablewright.sources.tables import apps, price_updates
from tablewright.streaming import feed as S
from tests.oracle import assert_same

CASES = [
    (FS.dedupe_price_updates, FS.DEDUPE_PRICE_UPDATES_SQL),
    (FS.price_audit_stream, FS.PRICE_AUDIT_STREAM_SQL),
    (FS.update_counts_hourly, FS.UPDATE_COUNTS_HOURLY_SQL),
    (FS.current_price_upsert_stream, FS.CURRENT_PRICE_UPSERT_STREAM_SQL),
    (FS.attack_sessions, FS.ATTACK_SESSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def _split_feed(spark, data_dir, folder, parts):
    """Write the feed in arrival order as ``parts`` files, returned in arrival order."""
    feed = price_updates(spark, data_dir).orderBy("ArrivedTime", "seq").collect()
    size = -(-len(feed) // parts)
    paths = []
    for i in range(parts):
        chunk = feed[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, S.FEED_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_and_batch_splits_change_nothing(spark, sf0001, tmp_path):
    """Feed files arrive one per micro-batch; the pipeline stops half way and resumes."""
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = _split_feed(spark, sf0001, str(tmp_path / "staged"), 4)
    pipe = FS.FeedPipeline(str(tmp_path / "pipe"))
    base = apps(spark, sf0001)

    def run_all():
        FS.run_dedupe(spark, str(landing), pipe, max_files_per_trigger=1)
        FS.run_price_audit_stream(spark, base, pipe)
        S.start_hourly_counts(spark, pipe.deduped, pipe.path("hourly"), pipe.checkpoint("hourly")).awaitTermination()
        S.start_current_price(spark, pipe.deduped, pipe.path("current"), pipe.checkpoint("current")).awaitTermination()
        S.start_sessions(spark, pipe.deduped, pipe.path("sessions"), pipe.checkpoint("sessions")).awaitTermination()

    for i, src in enumerate(staged):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), landing / f"feed-{i:03d}.parquet")
        if i in (1, 3):
            run_all()

    one_shot = FS.FeedPipeline(str(tmp_path / "one_shot"))
    FS.run_dedupe(spark, str(landing), one_shot)
    FS.run_price_audit_stream(spark, base, one_shot)
    S.start_hourly_counts(spark, one_shot.deduped, one_shot.path("hourly"), one_shot.checkpoint("hourly")).awaitTermination()
    S.start_current_price(spark, one_shot.deduped, one_shot.path("current"), one_shot.checkpoint("current")).awaitTermination()
    S.start_sessions(spark, one_shot.deduped, one_shot.path("sessions"), one_shot.checkpoint("sessions")).awaitTermination()

    read = spark.read
    assert _rows(read.parquet(pipe.deduped)) == _rows(read.parquet(one_shot.deduped))
    assert _rows(read.parquet(pipe.path("change_log")).drop("batch_id")) == _rows(
        read.parquet(one_shot.path("change_log")).drop("batch_id")
    )
    assert _rows(S.read_hourly_counts(spark, pipe.path("hourly"))) == _rows(
        S.read_hourly_counts(spark, one_shot.path("hourly"))
    )
    assert _rows(S.read_current_price(spark, pipe.path("current"))) == _rows(
        S.read_current_price(spark, one_shot.path("current"))
    )
    assert _rows(S.read_sessions(spark, pipe.path("sessions"))) == _rows(S.read_sessions(spark, one_shot.path("sessions")))
    assert read.parquet(pipe.deduped).count() == price_updates(spark, sf0001).select("seq").distinct().count()


def test_late_updates_go_to_side_table(spark, sf001):
    from tablewright.plans import prices as P

    pipe = FS._pipeline(spark, sf001, "late_side_table_test")
    FS.run_price_audit_stream(spark, apps(spark, sf001), pipe)
    side = spark.read.parquet(pipe.path("late_updates")).drop("batch_id")
    batch = P.late_price_updates(spark, sf001)
    assert _rows(side.select(*batch.columns)) == _rows(batch)


def test_merge_keeps_newer_price(spark):
    import datetime as dt
    import decimal

    t = dt.datetime(2024, 3, 1)
    cur = spark.createDataFrame([("A", decimal.Decimal("1.00"), t, 5)], S.CURRENT_PRICE)
    late = spark.createDataFrame(
        [("A", decimal.Decimal("2.00"), t, 4), ("B", decimal.Decimal("3.00"), t, 1)], S.CURRENT_PRICE
    )
    got = {r.App: r.Price for r in S.merge_latest(cur, late).collect()}
    assert got == {"A": decimal.Decimal("1.00"), "B": decimal.Decimal("3.00")}


def test_session_rule_and_late_bridge(spark):
    """Gaps of exactly 30 minutes stay in one session; a late update can join two stored sessions."""
    import datetime as dt
    import decimal

    t0 = dt.datetime(2024, 3, 1)

    def minutes(m, s=0):
        return t0 + dt.timedelta(minutes=m, seconds=s)

    first = spark.createDataFrame(
        [(1, "A", decimal.Decimal("1.00"), minutes(0), minutes(0)),
         (2, "A", decimal.Decimal("2.00"), minutes(30), minutes(30)),
         (3, "A", None, minutes(60, 1), minutes(60, 1)),
         (4, "A", decimal.Decimal("2.00"), minutes(120), minutes(120))],
        S.FEED_SCHEMA,
    )
    empty = spark.createDataFrame([], S.SESSION_STATE)
    state = S.session_batch(first, empty)
    rows = sorted((r.session_start, r.session_end, r.updates, len(r.prices)) for r in state.collect())
    assert rows == [(minutes(0), minutes(30), 2, 2), (minutes(60, 1), minutes(60, 1), 1, 0), (minutes(120), minutes(120), 1, 1)]
    late = spark.createDataFrame([(5, "A", decimal.Decimal("3.00"), minutes(90), minutes(200))], S.FEED_SCHEMA)
    merged = sorted((r.session_start, r.session_end, r.updates, len(r.prices)) for r in S.session_batch(late, state).collect())
    assert merged == [(minutes(0), minutes(30), 2, 2), (minutes(60, 1), minutes(120), 3, 2)]


def test_stream_stops_on_request_and_resumes(spark, sf0001, tmp_path):
    """A continuously running de-duplication stream is stopped, restarted, and loses or repeats nothing."""
    from tablewright.session import table_path

    pipe = FS.FeedPipeline(str(tmp_path / "continuous"))
    source = table_path(sf0001, "price_updates")
    every_second = S.Trigger(processing_time="1 second")
    for _ in range(2):
        q = S.start_dedupe(spark, source, pipe.deduped, pipe.checkpoint("dedupe"), trigger=every_second)
        q.processAllAvailable()
        q.stop()
        assert not q.isActive
    got = spark.read.parquet(pipe.deduped)
    assert got.count() == got.select("seq").distinct().count() == price_updates(spark, sf0001).select("seq").distinct().count()


def test_streams_on_an_empty_feed(spark, sf0001, tmp_path):
    """With no updates at all every streaming job still returns its (empty) table."""
    data = tmp_path / "empty_feed"
    data.mkdir()
    spark.createDataFrame([], S.FEED_SCHEMA).write.parquet(str(data / "price_updates.parquet"))
    apps(spark, sf0001).write.parquet(str(data / "apps.parquet"))
    for job in (FS.dedupe_price_updates, FS.price_audit_stream, FS.update_counts_hourly,
                FS.current_price_upsert_stream, FS.attack_sessions):
        assert job(spark, str(data)).count() == 0, job.__name__


def test_streams_on_a_feed_folder_without_files(spark, sf0001, tmp_path):
    """A source folder with no files runs no micro-batch; the jobs still return empty tables."""
    data = tmp_path / "no_files"
    (data / "price_updates.parquet").mkdir(parents=True)
    apps(spark, sf0001).write.parquet(str(data / "apps.parquet"))
    for job in (FS.dedupe_price_updates, FS.price_audit_stream, FS.update_counts_hourly,
                FS.current_price_upsert_stream, FS.attack_sessions):
        out = job(spark, str(data))
        assert out.count() == 0, job.__name__


def test_state_is_written_by_changes(spark, tmp_path, monkeypatch):
    from tablewright.streaming import feed

    monkeypatch.setattr(feed, "WHOLE_EVERY", 3)
    schema, root, want = "App string, n int", str(tmp_path / "state"), {}
    fields = spark.createDataFrame([], schema).schema
    for batch in range(9):
        changed = {f"app{batch % 4}": [batch, -batch], f"new{batch}": [batch]}
        rows = spark.createDataFrame([(a, n) for a, ns in changed.items() for n in ns], schema)
        for _ in range(2 if batch == 5 else 1):  # one batch is run again
            before = feed.read_state(spark, root, fields, batch, rows).collect()
            assert sorted(map(tuple, before)) == sorted((a, n) for a in changed for n in want.get(a, []))
            feed.write_state(spark, root, fields, rows, batch)
        assert spark.read.parquet(f"{root}/changed={batch}").count() == 3
        want |= changed
    assert sorted(map(tuple, feed.read_state(spark, root, fields).collect())) == sorted((a, n) for a, ns in want.items() for n in ns)
    assert len(feed._state_parts(spark, root, None)) <= 4
