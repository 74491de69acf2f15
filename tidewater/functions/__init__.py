"""Column expressions used by the cleaning and reporting steps.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tidewater.functions.text import blank_to_null, canonicalize, null_missing, strip, title_case
from tidewater.functions.numbers import parse_decimal, parse_integral
from tidewater.functions.dates import date_key, parse_date
from tidewater.functions.bands import depth_band

__all__ = [
    "blank_to_null",
    "canonicalize",
    "null_missing",
    "strip",
    "title_case",
    "parse_decimal",
    "parse_integral",
    "date_key",
    "parse_date",
    "depth_band",
]
