"""Money and number parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_unicode

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# A plain decimal number: optional sign, digits with an optional fraction (or
# only a fraction), optional exponent.  NaN, infinities, thousands separators
# and currency signs do not match.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    return _col(c).cast(MONEY)


def sum_money(c) -> Column:
    """Exact decimal total that never overflows the declared money type."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def parse_plain_number(c) -> Column:
    """The number as double when the stripped text is a plain number, else NULL."""
    stripped = strip_unicode(c)
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL (never an error) on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator, denominator) -> Column:
    return ratio(numerator, denominator) * F.lit(100.0)
