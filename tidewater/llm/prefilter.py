"""Dropping rows that a join would drop anyway before they travel.

The keys that a join can find are marked in a bitmap of fixed size, which every
task looks them up in.  Rows whose key is there always stay; of the others a few
stay by chance, so the join itself still decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, and those in one part of it as Spark builds it.
BITS, PART_BITS = 1 << 27, 1 << 15


def likely_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """All ``rows`` whose ``column`` has a value that ``keys`` has there too, and a few of the others."""
    place = F.pmod(F.xxhash64(column), F.lit(BITS)) + 1  # Spark counts bits from 1
    parts = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    bitmap = np.zeros((BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, bits in parts:
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def marked(places: pa.Array) -> pa.Array:
        at = np.asarray(places) - 1
        return pa.array((sent.value[at >> 3] >> (at & 7) & 1).astype(bool))

    marked.__annotations__ = {"places": pa.Array, "return": pa.Array}
    return rows.filter(F.arrow_udf(marked, "boolean")(place))
