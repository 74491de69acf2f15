"""Detection of personal data in text, in Spark's own expressions.

Regular expressions propose spans, checks such as Luhn's and the remainder by
97 confirm them, and words just before a span raise its score.  Every text is
read where it lies: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span that are searched for context words, and the score from which a span is reported.
CONTEXT, ENOUGH = 40, 0.5
#: Matches of a text that are placed together.
BLOCK = 64
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local")
#: Always reported once their check passes.
CERTAIN = KINDS[:4]

# The possessive forms and the look-behinds only save time: a match that fails
# from the first character of a run also fails from any later one.
_LOCAL = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "local": r"(?<![0-9+(-])\(?[0-9]{3,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9-])",
}
#: What every match of a kind holds; texts without it are not searched further.
_HOLDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]", "iban": r"[A-Z]{2}[0-9]{2}", "local": r"[0-9]{3}"}
_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local": 0.3}
_WORDS = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|host|server|address",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobile|telefon|tél|móvil",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "local": r"phone|\btel|call|mobile|telefon|tél|móvil",
}

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"


def remainder_97(account: Column) -> Column:
    """The remainder by 97 of an account number whose first four characters move to its end; 1 if valid."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add)


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "ip":
        return value.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")
    if kind == "iban":
        return remainder_97(F.replace(value, F.lit(" "), F.lit(""))) == 1
    return F.lit(True)


def _last(text: Column) -> Column:
    return F.substring(text, -CONTEXT, CONTEXT)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(steps: Column) -> Column:
    """Steps in blocks, each with the length of its text and the last characters of it."""
    each = F.transform(F.sequence(F.lit(0), F.greatest(F.size(steps) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(steps, i + 1, BLOCK))
    return F.transform(each, lambda block: F.struct(
        block.alias("steps"),
        F.aggregate(block, F.lit(0), lambda n, s: n + s["gap"] + s["length"]).alias("length"),
        F.aggregate(block, F.lit(""), lambda t, s: _last(F.concat(t, s["before"], s["value"]))).alias("last")))


def _scored(text: Column, kind: str) -> Column:
    """Every match that passes its check, with its place and score.

    Places follow from the lengths of matches and of the text between them.
    These are added up by block, as an array that grows along the whole text
    would be copied for every match.
    """
    found = F.regexp_extract_all(text, F.lit(_PATTERNS[kind]), F.lit(0))
    between = F.slice(F.split(text, _PATTERNS[kind], -1), 1, F.size(found))
    steps = F.zip_with(found, between, lambda value, gap: F.struct(
        F.length(gap).alias("gap"), _last(gap).alias("before"), F.length(value).alias("length"), _last(value).alias("value"), _passes(kind, value).alias("passes")))
    none = F.array().cast(_SPANS)

    def begin(starts: Column, block: Column) -> Column:
        at = F.element_at(starts, -1)["at"] + block["length"]
        return F.concat(starts, F.array(F.struct(at.alias("at"), block["last"].alias("before"))))

    def add(state: Column, step: Column) -> Column:
        start, before = state["at"] + step["gap"], F.concat(state["before"], step["before"])
        end = start + step["length"]
        bonus = F.when(F.lower(_last(before)).rlike(_WORDS[kind]), 0.3).otherwise(0.0)
        score = F.least(F.lit(_SCORE[kind]) + bonus, F.lit(1.0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), score.alias("score"))
        spans = F.when(step["passes"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), _last(F.concat(before, step["value"])).alias("before"), spans.alias("spans"))

    def place(block: Column, start: Column) -> Column:
        state = F.struct(start["at"].alias("at"), start["before"].alias("before"), none.alias("spans"))
        return F.coalesce(F.aggregate(block["steps"], state, add, lambda s: s["spans"]), none)

    first = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("before")))
    placed = _with(_with(steps, _blocks), lambda blocks: F.flatten(F.zip_with(blocks, F.aggregate(blocks, first, begin), place)))
    return F.when(text.rlike(_HOLDS[kind]), placed).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: spans (``start, end, kind, score``) in each whole text, by start and kind.

    Places count code points and ends are exclusive.  Matches of one kind never
    overlap.  ``email``, ``ip``, ``card`` and ``phone`` are reported whenever
    their check passes; ``iban`` (account numbers) and ``local`` (phone numbers
    without a country) need a score of 0.5, which for ``local`` takes a context
    word.  A null text counts as empty; each row keeps its own result, and a
    column named ``personal_data`` is replaced.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*(_scored(given, kind) for kind in KINDS)))
    certain = F.filter(spans, lambda s: s["kind"].isin(*CERTAIN) | (s["score"] >= ENOUGH))
    plain = F.transform(certain, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind", "score"))))
    return docs.withColumn("personal_data", plain)
