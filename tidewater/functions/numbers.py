"""Number parsing expressions for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import _col, strip

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


# A cast alone would also read suffixed and hexadecimal numbers, NaN and Infinity.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _try_double(s: Column) -> Column:
    d = F.when(s.rlike(_NUMBER), s.try_cast("double"))
    return F.when(F.abs(d) < float("inf"), d)


def parse_double(c: Column | str) -> Column:
    """Strip and read as a double; anything that is not a number is NULL."""
    return _try_double(strip(c))


def parse_decimal(c: Column | str) -> Column:
    """Strip, read a decimal comma as a point and parse a double, else NULL."""
    s = strip(c)
    return _try_double(F.when(s != "", F.replace(s, F.lit(","), F.lit("."))))


def parse_integral(c: Column | str) -> Column:
    """Strip and read a number; an integral value within int range becomes an int.

    ``'12.0'`` and ``' 12'`` give 12; fractions, junk and out-of-range values give
    NULL.  Going by way of double accepts the ``12.0`` spelling that a direct
    integer cast rejects.
    """
    d = _try_double(strip(_col(c)))
    ok = (d == F.floor(d)) & (d >= _INT_MIN) & (d <= _INT_MAX)
    return F.when(ok, d.cast("int"))


def parse_long(c: Column | str) -> Column:
    """Strip and read an integral number of 64 bits; ``'12.0'`` gives 12, all else NULL.

    Plain digits are read directly, since a double would round large ids.
    """
    s = strip(_col(c))
    d = _try_double(s)
    by_double = F.when((d == F.floor(d)) & (F.abs(d) < 2.0**53), d.cast("long"))
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("long")).otherwise(by_double)
