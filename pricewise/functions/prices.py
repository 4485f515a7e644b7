"""Price parsing, means and rounding.

Prices are ``DECIMAL(18,6)``: parsing rejects everything a float parser would
wrongly accept (``NaN``, ``inf``, hexadecimal, ``12d``), and sums are exact so a
mean does not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.text import strip_ws

PRICE_TYPE = "decimal(18,6)"

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. No thousands separators, currency signs or
# words.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: Column | str) -> Column:
    """Text to ``DECIMAL(18,6)``: strip white space, accept a plain number,
    round to six decimals; anything else and magnitudes of 10^12 or more are
    NULL."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(PRICE_TYPE))


def mean(c: Column | str) -> Column:
    """Exact sum of the non-null values over their count, as double; NULL when
    there is none. Independent of partitioning because the sum is decimal."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def round2(c: Column | str) -> Column:
    """Round to cents, ties to even on ``x * 100`` (as pandas' ``round(2)``)."""
    return F.rint(_col(c) * 100) / 100
