"""Restoring the keyed app store: against the DuckDB statements, and its laws."""

from __future__ import annotations

import pytest

from tablewright.plans import listings as L
from tablewright.sources.tables import listing_price_log
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [(L.restore_per_row, L.RESTORE_PER_ROW_SQL), (L.price_log_gaps, L.PRICE_LOG_GAPS_SQL)])
def test_matches_oracle(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_restoring_again_changes_nothing(spark, sf0001):
    once = L.restore_per_row(spark, sf0001)
    again = L.restore_listings(once, listing_price_log(spark, sf0001))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
