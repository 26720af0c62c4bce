"""Exact half-up rounding of count ratios.

Dashboards report ratios of counts to 4 places and percentages to 2.  Rounding
the double quotient ``a / b`` disagrees between engines on ties (57/800 is
0.07125 exactly, which doubles store just below the tie), so the quotient is
rounded in integer arithmetic: ``floor((2 * S * a + b) / (2 * b))`` is
``a * S / b`` rounded half up for non-negative counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled_half_up(num: Column, den: Column, scale: int) -> Column:
    """round_half_up(num * scale / den) as a long; null when den is 0 or null."""
    d = F.nullif(den.cast("long"), F.lit(0))
    top = num.cast("long") * (2 * scale) + d
    bottom = d * 2
    # (top - top mod bottom) is an exact multiple of bottom; the division is
    # exact up to double rounding, which F.round removes.
    return F.round((top - F.pmod(top, bottom)) / bottom).cast("long")


def ratio(num, den, places: int = 4) -> Column:
    """``num / den`` of counts rounded half up to ``places`` decimals; null on a zero denominator."""
    scale = 10**places
    return _scaled_half_up(_col(num), _col(den), scale) / F.lit(float(scale))


def pct(num, den, places: int = 2) -> Column:
    """``100 * num / den`` of counts rounded half up to ``places`` decimals; null on a zero denominator."""
    scale = 10**places
    return _scaled_half_up(_col(num), _col(den), 100 * scale) / F.lit(float(scale))


def round_half_up(value, places: int = 4) -> Column:
    """Round a double half up on its shortest decimal form (Spark's ``round``)."""
    return F.round(_col(value), places)


def round_scaled_mean(total_scaled, count, places: int = 4) -> Column:
    """Mean of values stored as integers of ``10**places`` units, rounded half up.

    ``total_scaled`` is the sum of ``round(v * 10**places)``; the result is
    ``total / count / 10**places`` rounded half up without a floating tie.
    """
    scale = 10**places
    return _scaled_half_up(_col(total_scaled), _col(count), 1) / F.lit(float(scale))
