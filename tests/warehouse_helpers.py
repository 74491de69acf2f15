"""Helpers of the library's tests: the test tables, a DuckDB checker and comparisons."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from tidewater.sources.tables import INPUT_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    return value


def as_bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def fold(text):
    """Case- and accent-insensitive spelling used to compare grouped labels."""
    import unicodedata
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()
