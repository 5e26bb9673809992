"""Small hand-made tables that pin the exact semantics of cleaning, auditing, splitting and growth."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablewright.operators import changes
from tablewright.operators.profiling import blank_profile
from tablewright.operators.trends import sustained_growth
from tablewright.plans import apps as A
from tablewright.plans import prices as P
from tablewright.plans import restaurants as R
from tablewright.sources.tables import APPS, PRICE_UPDATES, RESTAURANTS

D = decimal.Decimal

# a, rating, votes, location, rest_type, dish_liked, type -> rating, dish_liked, type after cleaning
CLEANING = [
    (1, "4.00", 10, "L1", "Cafe", "Tea", "Cafes", "4.13", "Tea", "Cafe"),
    (2, "4.25", 5, "L1", "Cafe", "NA", "NA", "4.13", R.UNLIKED, "Cafe"),
    (3, "0.00", 3, "L1", "Cafe", "Cake", "Desserts", "4.13", "Cake", "Dessert Parlor"),
    (4, "0.00", 0, "L1", "Cafe", "NA", "Delivery", "0.00", R.UNTRIED, "Delivery"),
    (5, "3.50", 0, "L1", "Cafe", "NA", "Fine Dining", "0.00", R.UNLIKED, "Dine-out"),
    (6, "2.00", 7, "L1", "Cafe", None, "", "2.00", None, ""),
    (7, "0.00", 4, "L2", "Casual Dining, Bar", "Soup", "NA", "0.00", "Soup", "Dine-out"),
    (8, "3.00", 2, "L2", None, "", "NA", "3.00", "", None),
    (9, "4.50", 1, "L2", "Sweet Shop", "Fudge", "NA", "4.50", "Fudge", "Dessert Parlor"),
]


def _restaurants(spark):
    rows = [
        (a, f"r{a}", "Yes", "No", D(r), v, loc, style, dish, "X", D("100.00"), typ)
        for a, r, v, loc, style, dish, typ, *_ in CLEANING
    ]
    return spark.createDataFrame(rows, RESTAURANTS)


def test_cleaning_as_written(spark):
    got = {r.name: r for r in R.clean(_restaurants(spark)).collect()}
    for a, *_, rating, dish, typ in CLEANING:
        row = got[f"r{a}"]
        assert (row.rating, row.dish_liked, row.type) == (D(rating), dish, typ), a


def test_cleaning_missing_only_imputes_only_zero_ratings(spark):
    got = {r.name: r.rating for r in R.clean(_restaurants(spark), only_missing=True).collect()}
    assert got["r1"] == D("4.00") and got["r2"] == D("4.25") and got["r3"] == D("4.13")


def test_blank_profile_counts(spark):
    p = blank_profile(_restaurants(spark), exclude=["a"]).first()
    assert (p.dish_liked, p.type, p.location, p.rest_type, p.rating, p.votes) == (1, 1, 0, 0, 3, 2)


def _apps(spark, prices):
    return spark.createDataFrame(
        [
            (name, "GAME", D("4.00"), 1, "1M", 10, "Paid", D(price), "Everyone", "Action", dt.date(2020, 1, 1), "1", "4")
            for name, price in prices
        ],
        APPS,
    )


def test_audit_and_both_restores(spark):
    base = _apps(spark, [("A", "0.00"), ("B", "5.00"), ("C", "1.00")])
    t = dt.datetime(2024, 3, 1)
    feed = spark.createDataFrame(
        [
            (1, "A", D("2.50"), t, t),
            (2, "A", D("3.20"), t + dt.timedelta(seconds=1), t + dt.timedelta(seconds=1)),
            (3, "B", D("5.00"), t + dt.timedelta(seconds=2), t + dt.timedelta(seconds=2)),
            (4, "B", D("9.00"), t + dt.timedelta(seconds=3), t + dt.timedelta(seconds=3)),
        ],
        PRICE_UPDATES,
    )
    log = P.price_change_log(base, feed)
    assert sorted((r.App, r.OldPrice, r.NewPrice) for r in log.collect()) == [
        ("A", D("0.00"), D("2.50")), ("A", D("2.50"), D("3.20")), ("B", D("5.00"), D("9.00")),
    ]
    updated = P.updated_prices(base, feed)
    assert {r.App: r.Price for r in updated.collect()} == {"A": D("3.20"), "B": D("9.00"), "C": D("1.00")}

    def restored(scope):
        out = changes.restore_from_log(updated, log, "App", "Price", P.ORDER, "OldPrice", scope)
        return {r.App: r.Price for r in out.collect()}

    assert restored("global") == {"A": D("0.00"), "B": D("0.00"), "C": D("1.00")}
    assert restored("per_key") == {"A": D("0.00"), "B": D("5.00"), "C": D("1.00")}


def test_genre_split_and_delimiters(spark):
    values = ["Art", "Art;Play", "A;B;C", ";B", "Café;", ""]
    df = spark.createDataFrame([(v,) for v in values], "Genres string")
    got = [tuple(r) for r in A.split_once(df, "Genres", ";", ("g1", "g2")).collect()]
    assert got == [("Art", "Art", ""), ("Art;Play", "Art", "Play"), ("A;B;C", "A", "B;C"), (";B", "", "B"),
                   ("Café;", "Café", ""), ("", "", "")]
    from tablewright.functions.text import count_occurrences

    assert [r[0] for r in df.select(count_occurrences("Genres", ";")).collect()] == [0, 1, 2, 1, 1, 0]


def test_sustained_growth_flat_dip_gap(spark):
    means = {"UP": (100, 110, 120), "FLAT": (100, 100, 100), "DIP": (100, 90, 120), "GAP": (None, 100, 120)}
    rows = [(loc, 2022 + i, m) for loc, ms in means.items() for i, m in enumerate(ms) if m is not None]
    df = spark.createDataFrame(rows, "loc string, year int, pay int")
    names = ("y2022", "y2023", "y2024")
    kept = {r.loc for r in sustained_growth(df, ["loc"], "year", "pay", names).collect()}
    strict = {r.loc for r in sustained_growth(df, ["loc"], "year", "pay", names, strict=True).collect()}
    assert kept == {"UP", "FLAT"} and strict == {"UP"}
    late = sustained_growth(df.where(F.col("year") >= 2025 - 2), ["loc"], "year", "pay", names, latest=F.lit(2024))
    assert {r.loc for r in late.collect()} == set()
