"""Joining the result of an aggregation back to its rows when one key may hold a large part of them.

An aggregation combines the rows of a frequent key before they travel, but a
join by that key brings them all to one task.  So every row belongs to one of a
fixed number of shares, the aggregation notes as bits which shares its key has,
and its result is copied to those alone.  Rows then join by key and share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that one key's rows can be dealt to.
SHARES = 32


def share_of(row_hash: str) -> Column:
    """The share of a row, by a hash that differs between the rows of one key."""
    return F.col(row_hash).bitwiseAND(SHARES - 1).cast("int")


def shares_held(row_hash: str) -> Column:
    """An aggregate: the shares in which a key has rows, one bit for each."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), share_of(row_hash)))


def join_back(rows: DataFrame, totals: DataFrame, keys: list[str], row_hash: str, held: str = "held") -> DataFrame:
    """Inner join of ``rows`` with the one row of ``totals`` for their keys, whose ``held`` came from ``shares_held``."""
    each = F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda i: F.getbit(F.col(held), i) == 1)
    copied = totals.withColumn("_share", F.explode(each)).drop(held)
    return rows.withColumn("_share", share_of(row_hash)).join(copied, [*keys, "_share"]).drop("_share")
