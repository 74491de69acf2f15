"""Water-depth bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import _col
from tidewater.rules import DEPTH_EDGES


def depth_band(c: Column | str, names: Sequence[str], unknown: str | None = None) -> Column:
    """Band of a depth in metres: below each edge in turn, else the last name.

    Negative depths fall in the first band and a depth equal to an edge in the
    next one.  A NULL depth gives ``unknown`` (NULL when not given).
    """
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(unknown))
    for edge, name in zip(DEPTH_EDGES, names):
        expr = expr.when(c < edge, F.lit(name))
    return expr.otherwise(F.lit(names[len(DEPTH_EDGES)]))
