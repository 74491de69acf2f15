"""Joins with the top groups of a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_top_groups(df: DataFrame, ranking: DataFrame, key: str, order: Sequence[Column], n: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the top ``n`` rows of ``ranking``.

    The kept keys are at most ``n`` rows, so the semi join broadcasts them.
    """
    kept = ranking.orderBy(*order).limit(n).select(key)
    return df.join(F.broadcast(kept), key, "left_semi")
