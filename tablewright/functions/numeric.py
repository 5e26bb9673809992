"""Exact decimal arithmetic for means, shares and rounding.

Spark's ``avg`` of a decimal rounds the quotient to the input scale plus four
places, and ``round`` of that value can then differ from rounding the exact mean
(a double rounding). These helpers keep sums and counts as integers and round the
exact ratio once, halves away from zero, as SQL ``ROUND`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unscaled(col: Column | str, scale: int) -> Column:
    """Integer value of a decimal with ``scale`` places: 4.25 at scale 2 is 425."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * (10**scale)).cast("long")


def round_ratio(num: Column, den: Column, num_scale: int, out_scale: int) -> Column:
    """``num / den`` rounded to ``out_scale`` places, halves away from zero.

    ``num`` and ``den`` are integers; ``num`` holds a value with ``num_scale``
    implied places. Returns a decimal, or NULL when ``den`` is 0 or NULL. The
    rounding is done in integer arithmetic, so it is exact.
    """
    shift = out_scale - num_scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    if shift >= 0:
        n = n * F.lit(10**shift).cast("decimal(38,0)")
    else:
        d = d * F.lit(10 ** (-shift)).cast("decimal(38,0)")
    a, b = F.abs(n), F.abs(d)
    top, bottom = a * 2 + b, b * 2
    # floor(top / bottom) without a rounded decimal quotient: subtract the remainder first
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    units = F.when(d != 0, sign * q)
    return (units / F.lit(10**out_scale)).cast(f"decimal(38,{out_scale})")


def rounded_mean(col: Column | str, scale: int, out_scale: int = 2, precision: int = 8) -> Column:
    """Aggregate: the exact mean of a decimal column, rounded once to ``out_scale``.

    NULL inputs are skipped, as ``avg`` skips them; an empty group gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return round_ratio(F.sum(unscaled(c, scale)), F.count(c), scale, out_scale).cast(
        f"decimal({precision},{out_scale})"
    )


def mean_order(total: Column, n: Column) -> Column:
    """Orders like the exact mean ``total / n`` of non-negative integers, and is equal only for equal means.

    The quotient's whole part and 36 decimal places, by long division in integers: two
    means that differ do so within the places that the product of their counts has.
    """
    digits, rest = [F.call_function("div", total, n)], total % n
    for _ in range(4):
        scaled = rest.cast("decimal(38,0)") * F.lit(10**9).cast("decimal(10,0)")
        digits.append(F.call_function("div", scaled, n.cast("decimal(20,0)")))
        rest = (scaled % n.cast("decimal(20,0)")).cast("long")
    return F.struct(*[d.alias(f"d{i}") for i, d in enumerate(digits)])


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
