"""Date parsing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import _col, strip
from tidewater.rules import DATE_FORMATS


def parse_date(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Strip, then take the first format that yields a real calendar date.

    Each attempt is a ``try_to_timestamp``, so junk, blanks and impossible dates
    such as 2/30/2019 give NULL instead of failing the job; any time of day is
    dropped.  ``coalesce`` stops at the first format that succeeds.
    """
    s = strip(_col(c))
    s = F.when(s != "", s)
    # A layout can only match text with exactly its separator characters, so each
    # row tries just the layouts of its own separator signature, in list order.
    groups: dict[tuple, list[str]] = {}
    for f in formats:
        groups.setdefault(_signature(f), []).append(f)
    expr = None
    for sig, group in groups.items():
        attempt = F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in group])
        cond = _has_signature(s, sig)
        expr = F.when(cond, attempt) if expr is None else expr.when(cond, attempt)
    return expr.cast("date")


_SEPARATORS = "/-,:"


def _signature(fmt: str) -> tuple:
    literal = "".join(ch for ch in fmt if ch in _SEPARATORS)
    return tuple(sep in literal for sep in _SEPARATORS)


def _has_signature(s: Column, sig: tuple) -> Column:
    cond = F.lit(True)
    for sep, present in zip(_SEPARATORS, sig):
        cond = cond & (s.contains(sep) if present else ~s.contains(sep))
    return cond


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyymmdd (2019-03-05 gives 20190305)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_of(value) -> int | None:
    """The yyyymmdd key of a Python date, ISO string or None."""
    if value is None:
        return None
    text = str(value)[:10]
    y, m, d = text.split("-")
    return int(y) * 10000 + int(m) * 100 + int(d)
