"""Percent changes, whole-number rounding and trend labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pct_change(first: Column | str, last: Column | str) -> Column:
    """100 x (last - first) / first, multiplying before dividing; NULL when first is 0."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.try_divide(F.lit(100.0) * (last - first), first)


def round_half_even(x: Column) -> Column:
    """Whole number, exact halves to the even neighbour (2.5 -> 2, -0.25 -> 0)."""
    return F.bround(x, 0).try_cast("long")


def round_half_up(x: Column) -> Column:
    """Whole number, exact halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(x, 0).try_cast("long")


ROUNDING = {"half_even": round_half_even, "half_up": round_half_up}


def whole_change(first: Column | str, last: Column | str, rounding: str = "half_even") -> Column:
    """Rounded percent change as a 64-bit integer, so -0 and 0 are one value."""
    return ROUNDING[rounding](pct_change(first, last))


def year_change_label(years, changes: Column, decimals: bool) -> Column:
    """``2016:10%, 2017:0%, 2018:-2%`` (or ``10.0%`` with ``decimals``) from an array of changes.

    ``changes`` holds one whole number per year, in the order of ``years``.
    """
    fmt = "%d:%d.0%%" if decimals else "%d:%d%%"
    parts = [F.format_string(fmt, F.lit(int(y)), changes.getItem(i)) for i, y in enumerate(years)]
    return F.concat_ws(", ", *parts)


def report_line(names: Column, label: Column) -> Column:
    """``[A, B]->{2016:1%, 2017:2%, 2018:3%}``: a group of names and its label on one line."""
    return F.concat(F.lit("["), F.array_join(names, ", "), F.lit("]->{"), label, F.lit("}"))
