"""Detection of credentials in text, with parts of one credential linked across a scope.

Some secrets are plain from their form.  Others, such as a bare random string,
are only credible beside their counterparts.  So each text yields parts (who,
secret, where), every part spans a scope around it, and a weak part is reported
only if its scope overlaps that of a complementary part.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed.
STRONG = ("assign", "access", "hex")
WEAK = ("login", "opaque", "endpoint")
#: Characters around a part within which its counterparts count.
SCOPE = 200

_PATTERNS = {
    "assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "login": re.compile(r"""(?ai:\b(?:username|user|login|account|client_id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{20,}={0,2}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"\b[a-z][a-z0-9+]+://[A-Za-z0-9.:@-]{4,}"),
}
#: Which parts make each weak part credible.
PARTNERS = {
    "login": ("assign", "hex", "opaque"),
    "opaque": ("access", "login", "endpoint"),
    "endpoint": ("assign", "access", "opaque"),
}

Part = tuple[int, int, str]


def _is_random(value: str) -> bool:
    return any(c.isdigit() for c in value) and value.lower() != value and value.upper() != value


def parts(text: str) -> list[Part]:
    """Every part of a credential in ``text``, weak ones included.

    The plain searches for fixed characters only save time: a pattern cannot
    match a text that lacks them.
    """
    found = [(*m.span(), "hex") for m in _PATTERNS["hex"].finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _PATTERNS["access"].finditer(text)]
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in _PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
        found += [(*m.span(), "login") for m in _PATTERNS["login"].finditer(text)]
    if "://" in text:
        found += [(*m.span(), "endpoint") for m in _PATTERNS["endpoint"].finditer(text)]
    if any(kind in PARTNERS["opaque"] for _, _, kind in found):
        found += [(*m.span(), "opaque") for m in _PATTERNS["opaque"].finditer(text) if _is_random(m[0])]
    return found


def linked(found: list[Part], scope: int = SCOPE) -> list[Part]:
    """Drop weak parts without a complementary part whose scope overlaps theirs, and those within a strong part.

    An interval join: of the partners that start early enough, sorted by start,
    the one that reaches furthest decides.
    """
    starts: dict[str, list[int]] = {}
    reach: dict[str, list[int]] = {}
    for start, end, kind in sorted(found):
        starts.setdefault(kind, []).append(start)
        furthest = reach.setdefault(kind, [])
        furthest.append(max(end, furthest[-1]) if furthest else end)

    def near(start: int, end: int, kind: str) -> bool:
        n = bisect_right(starts.get(kind, []), end)
        return n > 0 and reach[kind][n - 1] >= start

    kept = [
        (start, end, kind) for start, end, kind in found
        if kind in STRONG
        or any(near(start - scope, end + scope, other) for other in PARTNERS[kind])
        and not any(near(start + 1, end - 1, other) for other in STRONG)
    ]
    return sorted(kept, key=lambda x: (x[0], (STRONG + WEAK).index(x[2])))


def credential_spans(texts: pa.Array) -> pa.Array:
    """Spans of credentials in code points, by start and kind; null counts as empty."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    found = ([dict(zip(("start", "end", "kind"), s)) for s in linked(parts(t.as_py() or ""))] for t in texts)
    return pa.array(list(found), pa.list_(span))


def find_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``credentials``: the spans (``start, end, kind``) of credentials in each whole text.

    ``assign`` (a named secret and its value), ``access`` (an access
    identifier) and ``hex`` (a long hexadecimal string) are always reported;
    ``login``, ``opaque`` and ``endpoint`` only where complementary parts stand
    within 200 characters.  A null text counts as empty; each row keeps its
    own result, and a column named ``credentials`` is replaced.
    """
    spans = F.arrow_udf(credential_spans, "array<struct<start:int,end:int,kind:string>>")
    return docs.withColumn("credentials", spans(F.col(text)))


def _redacted(texts: pa.Array) -> pa.Array:
    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, end, kind in linked(parts(text or "")):
            if end > at:
                out += [text[at:start], f"[{kind}]"]
                at = end
        return "".join([*out, text[at:]]) if out else text

    return pa.array([clean(t.as_py()) for t in texts], pa.string())


def redact_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every credential by its kind in square brackets; other texts and null ones stay as they are."""
    return docs.withColumn(text, F.arrow_udf(_redacted, "string")(F.col(text)))
