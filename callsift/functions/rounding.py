"""Exact decimal rounding of ratios and means.

Rounding a double product such as 100 * 23 / 4000 is not portable: engines
disagree on the last bit.  These expressions round the exact rational value
with 64-bit integer division (`div`), then divide once by a power of ten, so
any engine that divides integers the same way gets the same double.
Under ANSI mode an overflow raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, on longs."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def pct_half_up(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole rounded half up to `places` decimals; null when whole is 0.

    Both arguments are non-negative integer counts.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    scale = 10**places
    num = idiv(F.lit(200 * scale) * part + whole, F.lit(2) * whole)
    return F.when(whole == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / F.lit(float(scale)))


def ratio_half_away(num: Column | str, den: Column | str, places: int = 2, times: int = 1) -> Column:
    """times * num / den rounded half away from zero to `places` decimals; null when den is 0.

    num is a signed integer, den a positive integer.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scale = 10**places
    mag = idiv(F.abs(num) * F.lit(2 * scale * times) + den, F.lit(2) * den)
    signed = F.when(num < 0, -mag).otherwise(mag)
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(float(scale)))


def cents(amount: Column | str) -> Column:
    """A money amount with two decimals as an exact integer number of cents."""
    return F.round(_col(amount) * F.lit(100.0)).cast("long")


def mean_of_cents(cents_sum: Column | str, n: Column | str, places: int = 2) -> Column:
    """Mean amount (cents_sum / 100 / n) rounded half away from zero to `places` decimals."""
    return ratio_half_away(cents_sum, _col(n).cast("long") * F.lit(100), places)


def cents_to_amount(cents_sum: Column | str) -> Column:
    """Exact cents back to a double amount."""
    return _col(cents_sum).cast("double") / F.lit(100.0)
