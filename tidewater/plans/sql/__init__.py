"""Reference statements, in DuckDB's SQL dialect, for the queries that have one.

Each ``<name>.sql`` states what the query of that name returns, written
directly over the delivered tables (``plastic_samples``, ``species_richness``,
``label_aliases``, ``depth_defaults``).  Most statements read the cleaned
records, so ``reference_sql`` puts the cleaning statements in front of them as
``clean_samples`` and ``clean_species``.  The tests compare every query with
its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASES = ("clean_samples", "clean_species")


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The statement of ``name`` as written."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the delivered tables."""
    body = statement(name)
    if name in _BASES:
        return body
    ctes = ",\n".join(f"{base} AS (\n{statement(base)}\n)" for base in _BASES)
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
