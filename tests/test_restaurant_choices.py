"""Best value, dishes liked together and column dependencies against SQL and plain Python versions."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from tablewright.operators.dependencies import column_dependencies
from tablewright.plans import restaurant_choices as C
from tests.oracle import assert_same

CASES = [(C.best_value_restaurants, C.BEST_VALUE_RESTAURANTS_SQL), (C.column_dependencies, C.COLUMN_DEPENDENCIES_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_unbeaten_equals_all_pairs(spark):
    rng = random.Random(7)
    rows = [(rng.choice("xy"), i, Decimal(rng.randint(1, 50)) / 10, rng.randint(1, 30), Decimal(rng.randint(1, 12))) for i in range(400)]
    rows += [(*r[:1], r[1] + 1000, *r[2:]) for r in rows[:50]]
    offers = spark.createDataFrame(rows, "place string, id int, rating decimal(4,2), votes int, approx_cost decimal(8,2)")

    def beats(b, a):
        return b[0] == a[0] and b[2] >= a[2] and b[3] >= a[3] and b[4] <= a[4] and b[2:] != a[2:]

    want = {a[1] for a in rows if not any(beats(b, a) for b in rows)}
    assert {r.id for r in C.unbeaten(offers, ["place"]).collect()} == want


def test_dishes_together_equal_all_subsets(spark):
    # made-up menus: NULL, 'NA', repeated dishes and repeated listings count as one menu or none
    rng = random.Random(3)
    menus = [(f"r{i}", "L", ", ".join(rng.sample(["Tea", "tea", "Naan", "Dal", "Élan", "Cake"], rng.randint(1, 5)))) for i in range(60)]
    rows = menus + menus[:20] + [("a", "L", None), ("b", "L", "NA, "), ("r0", "L", menus[0][2] + ", NA," + menus[0][2])]
    got = C.dishes_together(spark.createDataFrame(rows, "name string, location string, dish_liked string")).collect()
    sets = [set(m[2].split(", ")) for m in menus]
    count = Counter(c for s in sets for k in range(1, 6) for c in combinations(sorted(s), k))
    want = {", ".join(c): (len(c), n) for c, n in count.items() if n >= 10 and len(c) > 1}
    assert want and {r.dishes: (r["size"], r.menus) for r in got} == want
    for r in got:
        chance = prod(count[d,] / 60 for d in r.dishes.split(", "))
        assert r.lift == pytest.approx(r.menus / 60 / chance)


def test_empty_tables(spark):
    listings = spark.createDataFrame([], "name string, location string, dish_liked string")
    assert C.dishes_together(listings).count() == 0
    rows = column_dependencies(listings, listings.columns).collect()
    assert len(rows) == 9 and {(r.groups, r.violations) for r in rows} == {(0, 0)}


@pytest.mark.parametrize("place_rows,frequent_rows", [(50, 20), (50, 60), (1000, 1000), (50, 0)])
def test_dependencies_with_frequent_and_rare_values(spark, place_rows, frequent_rows):
    rng = random.Random(11)
    rows = [(rng.choice("xxxxy"), rng.choice([None, "", "a", "b"]), rng.randint(0, 9) ** 2, rng.randint(0, 150), str(rng.randint(0, 40))) for _ in range(400)]
    rows += rows[:40]
    got = column_dependencies(spark.createDataFrame(rows, "a string, b string, c int, d int, e string"), list("abcde"), place_rows, frequent_rows)
    want = {}
    for determinant in [d for size in (1, 2) for d in combinations(range(5), size)]:
        for c in set(range(5)) - set(determinant):
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[m] for m in determinant), Counter())[r[c]] += 1
            want[",".join("abcde"[m] for m in determinant), "abcde"[c]] = (len(groups), sum(g.total() - max(g.values()) for g in groups.values()))
    assert {(r.determinant, r.dependent): (r.groups, r.violations) for r in got.collect()} == want


def test_dependencies_move_a_row_once_per_column(spark, tmp_path):
    columns = list("abcdef")
    spark.range(500).select(*[F.col("id").cast("string").alias(c) for c in columns]).write.parquet(str(tmp_path / "t"))
    got = column_dependencies(spark.read.parquet(str(tmp_path / "t")), columns)
    got.collect()
    plan = got._jdf.queryExecution().executedPlan()
    moved, todo = [], [plan]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
            continue
        if node.nodeName().endswith("QueryStage"):
            todo.append(node.plan())
            continue
        if node.nodeName() == "Exchange":
            moved.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    assert 500 <= max(moved) <= 500 * len(columns)
