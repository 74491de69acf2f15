"""Case- and accent-insensitive label classes.

Dimensions keep every exact spelling as its own row, but reports group labels
that are equal when case and accents are ignored (``Río`` with ``rio``; a
trailing space still differs).  The class is worked out once on the small
dimension table, so the fact table is grouped on a plain string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.rules import LABEL_COLLATION


def display_key(label):
    """Sort key that prefers mixed-case spellings ('Maren Sound' over 'MAREN SOUND'), then binary order."""
    label = F.col(label) if isinstance(label, str) else label
    all_upper = F.when(label == F.upper(label), F.lit("1")).otherwise(F.lit("0"))
    all_lower = F.when(label == F.lower(label), F.lit("1")).otherwise(F.lit("0"))
    return F.concat(all_upper, all_lower, label)


def label_classes(dim: DataFrame, id_col: str, label_col: str, collation: str = LABEL_COLLATION) -> DataFrame:
    """Map each dimension id to its class label, one chosen spelling per class.

    The shown spelling is the class member with the smallest ``display_key``,
    so it does not depend on which rows a query happens to read.
    """
    cls = Window.partitionBy(F.collate(F.col(label_col), collation))
    chosen = F.min(display_key(label_col)).over(cls)
    return dim.select(id_col, F.substring(chosen, 3, 1 << 30).alias(label_col))


def class_key(c, collation: str = LABEL_COLLATION):
    """Sort or compare expression that ignores case and accents."""
    return F.collate(c, collation)
