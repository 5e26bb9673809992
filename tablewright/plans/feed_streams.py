"""Streaming jobs over the price feed, run to completion over what the feed holds now.

Each function starts the checkpointed queries of :mod:`tablewright.streaming.feed`
with an ``availableNow`` trigger, waits for them, and returns the table they wrote.
Run on a schedule (or with a processing-time trigger) the same queries continue
from their checkpoints.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.prices import LATE_PRICE_UPDATES_SQL
from tablewright.session import run_dir, table_path
from tablewright.sources.tables import apps
from tablewright.streaming import feed as S


@dataclass
class FeedPipeline:
    """Folders of one pipeline run: the de-duplicated feed, sinks and checkpoints."""

    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def deduped(self) -> str:
        return self.path("feed_distinct")

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def run_dedupe(spark: SparkSession, source: str, pipe: FeedPipeline, max_files_per_trigger: int | None = None) -> None:
    S.start_dedupe(spark, source, pipe.deduped, pipe.checkpoint("dedupe"), max_files_per_trigger=max_files_per_trigger).awaitTermination()


def _pipeline(spark: SparkSession, data_dir: str, name: str) -> FeedPipeline:
    pipe = FeedPipeline(run_dir(spark, name))
    run_dedupe(spark, table_path(data_dir, "price_updates"), pipe)
    return pipe


def dedupe_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct update of the feed, written by the checkpointed de-duplication stream."""
    pipe = _pipeline(spark, data_dir, "dedupe_price_updates")
    return S.read_table(spark, pipe.deduped, S.FEED_SCHEMA)


def run_price_audit_stream(spark: SparkSession, apps_df: DataFrame, pipe: FeedPipeline) -> None:
    S.start_price_audit(
        spark, pipe.deduped, apps_df, pipe.path("change_log"), pipe.path("late_updates"), pipe.checkpoint("audit")
    ).awaitTermination()


def price_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log captured continuously from the feed; late updates go to a side table."""
    pipe = _pipeline(spark, data_dir, "price_audit_stream")
    run_price_audit_stream(spark, apps(spark, data_dir), pipe)
    return S.read_table(spark, pipe.path("change_log"), S.CHANGE_LOG)


def update_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates per app and event-time hour, counted by a checkpointed windowed aggregation."""
    pipe = _pipeline(spark, data_dir, "update_counts_hourly")
    S.start_hourly_counts(spark, pipe.deduped, pipe.path("hourly_counts"), pipe.checkpoint("hourly")).awaitTermination()
    return S.read_hourly_counts(spark, pipe.path("hourly_counts"))


def current_price_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's latest valid price, maintained by merging every micro-batch into a keyed table."""
    pipe = _pipeline(spark, data_dir, "current_price_upsert_stream")
    S.start_current_price(spark, pipe.deduped, pipe.path("current_price"), pipe.checkpoint("current")).awaitTermination()
    return S.read_current_price(spark, pipe.path("current_price"))


def attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of updates per app separated by more than 30 quiet minutes, kept in per-app state."""
    pipe = _pipeline(spark, data_dir, "attack_sessions")
    S.start_sessions(spark, pipe.deduped, pipe.path("sessions"), pipe.checkpoint("sessions")).awaitTermination()
    return S.read_sessions(spark, pipe.path("sessions"))


DEDUPE_PRICE_UPDATES_SQL = "SELECT DISTINCT * FROM price_updates"

# The stream applies the feed in arrival order and skips late updates; its log is the
# batch log of the feed without them.
PRICE_AUDIT_STREAM_SQL = f"""
WITH late AS ({LATE_PRICE_UPDATES_SQL}),
v AS (SELECT DISTINCT * FROM price_updates WHERE NewPrice IS NOT NULL AND seq NOT IN (SELECT seq FROM late)),
s AS (SELECT *, lag(NewPrice) OVER w AS prev, row_number() OVER w AS rn FROM v
      WINDOW w AS (PARTITION BY App ORDER BY UpdatedTime, seq)),
l AS (SELECT s.App, CASE WHEN rn = 1 THEN a.Price ELSE prev END AS OldPrice, s.NewPrice, s.UpdatedTime, s.seq
      FROM s JOIN apps a ON a.App = s.App)
SELECT * FROM l WHERE OldPrice <> NewPrice
"""

UPDATE_COUNTS_HOURLY_SQL = """
SELECT App, date_trunc('hour', UpdatedTime) AS window_start,
  date_trunc('hour', UpdatedTime) + INTERVAL 1 HOUR AS window_end,
  count(*)::BIGINT AS updates, count_if(NewPrice IS NULL)::BIGINT AS null_prices
FROM (SELECT DISTINCT * FROM price_updates) GROUP BY ALL
"""

CURRENT_PRICE_UPSERT_STREAM_SQL = """
SELECT App, arg_max(NewPrice, (UpdatedTime, seq)) AS Price, max((UpdatedTime, seq))[1] AS UpdatedTime,
  max((UpdatedTime, seq))[2] AS seq
FROM price_updates WHERE NewPrice IS NOT NULL GROUP BY App
"""

ATTACK_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_updates),
g AS (SELECT *, CASE WHEN UpdatedTime - lag(UpdatedTime) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY App ORDER BY UpdatedTime, seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY App ORDER BY UpdatedTime, seq) AS sid FROM g)
SELECT App, min(UpdatedTime) AS session_start, max(UpdatedTime) AS session_end, count(*)::BIGINT AS updates,
  count(DISTINCT NewPrice)::BIGINT AS distinct_prices
FROM s GROUP BY App, sid
"""
