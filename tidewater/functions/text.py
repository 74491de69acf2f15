"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.rules import MISSING_TOKENS

# Leading or trailing white space as Python's str.strip sees it: Unicode white
# space (tabs and no-break spaces included) plus the ASCII separator controls.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole field is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; a blank becomes ''.

    Spark's ``trim`` only removes the space character, so tabs and no-break
    spaces would survive it.
    """
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str, tokens: Iterable[str]) -> Column:
    """Strip, then NULL when the stripped value is one of ``tokens``."""
    s = strip(c)
    return F.when(~s.isin(list(tokens)), s)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    This is the word rule of Python's ``str.title``: any non-letter (hyphen,
    apostrophe, digit, space) starts a new word, so ``stainless-steel`` gives
    ``Stainless-Steel``.  ``initcap`` only splits on white space.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    # Plain ASCII words split by spaces are the common case; initcap gives the same result there
    # without the per-row array of runs.
    simple = c.rlike(r"^[A-Za-z ]*$")
    return F.when(simple, F.initcap(c)).when(c.isNotNull(), F.array_join(cased, ""))


def canonicalize(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through.

    Matching is exact and case-sensitive.  The mapping becomes a literal map,
    so the rewrite is a single hash lookup per row with no join.
    """
    c = _col(c)
    if not mapping:
        return c
    pairs = []
    for raw, canonical in sorted(mapping.items()):
        pairs += [F.lit(raw), F.lit(canonical)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)
