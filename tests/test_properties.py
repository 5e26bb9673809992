"""Property tests: bucketed scans equal plain windows; CSV writing then loading is an exact round trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.sequence import max_before_in_key, previous_in_key, sum_before_in_key
from tablewright.sources import csv
from tablewright.sources.tables import CSV_LINES, SALARIES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

T0 = dt.datetime(2024, 3, 1)

# keys drawn with one hot key; times spread over a few hours so rows cross bucket borders
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(min_value=0, max_value=5 * 3600),
        st.integers(min_value=-50, max_value=50),
    ),
    min_size=1,
    max_size=120,
)


@SETTINGS
@given(rows=rows_strategy)
def test_bucketed_scans_equal_windows(spark, rows):
    data = [(i, k, T0 + dt.timedelta(seconds=s), v) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t timestamp_ntz, v int")
    order = ["t", "id"]
    bucket = F.date_trunc("hour", "t")
    w = Window.partitionBy("k").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "id",
        F.lag("v").over(w).alias("prev"),
        F.max("v").over(before).alias("mx"),
        F.coalesce(F.sum("v").over(before), F.lit(0)).alias("sm"),
    )
    got = (
        previous_in_key(df, "k", order, "v", bucket, "prev", "first")
        .join(max_before_in_key(df, "k", order, F.col("v"), bucket, "mx").select("id", "mx"), "id")
        .join(sum_before_in_key(df, "k", order, F.col("v"), bucket, "sm").select("id", "sm"), "id")
        .select("id", "prev", "mx", "sm")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


# text values with the characters that make CSV hard: separators, quotes, line feeds, accents
text = st.text(alphabet=st.sampled_from(list("ab É,\";\n")), max_size=12)
salary_row = st.tuples(
    st.integers(2020, 2024), text, text, text,
    st.integers(-(2**31), 2**31 - 1), text, st.integers(0, 10**6), text, st.sampled_from([0, 50, 100]), text, text,
)


def _field(value, quote: bool, escape: str) -> str:
    if isinstance(value, int):
        return f'"{value}"' if quote else str(value)
    needs = any(c in value for c in ',"\n')
    if not (quote or needs):
        return value
    inner = value.replace('"', '""' if escape == "double" else '\\"')
    return f'"{inner}"'


@SETTINGS
@given(
    rows=st.lists(salary_row, min_size=1, max_size=25),
    quote=st.booleans(),
    escape=st.sampled_from(["double", "backslash"]),
    crlf=st.booleans(),
    final_empty=st.booleans(),
)
def test_csv_round_trip(spark, rows, quote, escape, crlf, final_empty):
    records = [",".join(_field(v, quote, escape) for v in r) for r in rows]
    text_body = "\n".join(["h1,h2"] + records) + ("\n" if final_empty else "")
    lines = text_body.split("\n")
    if crlf:
        lines = [x + "\r" if i < len(lines) - 1 else x for i, x in enumerate(lines)]
    data = [(i, "salaries/made_up.csv", i + 1, x) for i, x in enumerate(lines)]
    df = spark.createDataFrame(data, CSV_LINES)
    checked = csv.checked_records(df, "salaries", SALARIES)
    typed = csv.typed_rows(checked, SALARIES).orderBy("line_no")
    assert checked.where(F.col("reason").isNotNull()).count() == 0
    got = [tuple(r)[2:] for r in typed.collect()]
    assert got == [tuple(r) for r in rows]


@SETTINGS
@given(
    pairs=st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)),
            st.integers(min_value=-(2**63), max_value=2**63 - 1),
        ),
        min_size=2,
        max_size=40,
    )
)
def test_packed_order_orders_like_the_pair(spark, pairs):
    from tablewright.operators.sequence import packed_order

    rows = [(i, t.isoformat(sep=" "), s) for i, (t, s) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, t string, s long").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = [r.i for r in df.orderBy(packed_order("t", "s"), "i").collect()]
    want = [i for i, _ in sorted(enumerate(pairs), key=lambda x: (x[1][0], x[1][1], x[0]))]
    assert got == want


@SETTINGS
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9)), min_size=1, max_size=40
    ),
    num_scale=st.integers(0, 4),
    out_scale=st.integers(0, 4),
)
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs, num_scale, out_scale):
    import decimal

    from tablewright.functions.numeric import round_ratio

    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    got = {r.i: r.q for r in df.select("i", round_ratio(F.col("n"), F.col("d"), num_scale, out_scale).alias("q")).collect()}
    ctx = decimal.Context(prec=80, rounding=decimal.ROUND_HALF_UP)
    for i, (n, d) in enumerate(pairs):
        if d == 0:
            assert got[i] is None
            continue
        exact = ctx.divide(decimal.Decimal(n).scaleb(-num_scale), decimal.Decimal(d))
        want = exact.quantize(decimal.Decimal(1).scaleb(-out_scale), rounding=decimal.ROUND_HALF_UP, context=ctx)
        assert got[i] == want, (n, d, num_scale, out_scale, got[i], want)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 9)), min_size=1, max_size=30),
    source=st.dictionaries(st.sampled_from(["a", "b", "z"]), st.integers(100, 109), max_size=3),
)
def test_update_from_keeps_rows_and_only_changes_matches(spark, rows, source):
    from tablewright.operators.updates import update_from

    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "i int, k string, v int")
    src = spark.createDataFrame(list(source.items()) or [("none", 0)], "k string, nv int").where(F.col("k") != "none")
    got = {r.i: r.v for r in update_from(df, src, ["k"], {"v": "nv"}).collect()}
    assert len(got) == len(rows)
    for i, (k, v) in enumerate(rows):
        assert got[i] == (source[k] if k in source else v)
