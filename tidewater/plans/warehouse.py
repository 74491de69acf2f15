"""Validating and publishing the star as a warehouse.

A refresh builds and checks all eleven tables in a staging folder, copies them
to a new version folder ``<warehouse>/v=<version>/<table>``, and then writes
the version's ``_manifest`` (one row per table with its row count).  Readers
open the newest version that has a manifest, so they see either the old
warehouse or the new one, never a mix; a refresh that stops half-way leaves a
version without manifest that no reader opens, and rerunning the job simply
publishes a complete new version.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import quality
from tidewater.plans.star import (
    DIMENSIONS, FACTS, LABEL_DIMENSIONS, SCHEMAS, TABLES, DerivedStar, FrameStar, Star, StoredStar, conform)
from tidewater.rules import LABEL_COLLATION, LABEL_LENGTHS
from tidewater.session import checkpoint_dir

MANIFEST = "manifest"

# Primary keys per table; the label dimensions are keyed by their surrogate id.
PRIMARY_KEYS = {name: [SCHEMAS[name].fields[0].name] for name in TABLES}

# Foreign keys: (fact table, column, dimension table, dimension key).
FOREIGN_KEYS = [
    ("fact_microplastics", "location_id", "dim_location", "location_id"),
    ("fact_microplastics", "ocean_id", "dim_ocean", "ocean_id"),
    ("fact_microplastics", "region_id", "dim_region", "region_id"),
    ("fact_microplastics", "marine_setting_id", "dim_marine_setting", "marine_setting_id"),
    ("fact_microplastics", "method_id", "dim_sampling_method", "method_id"),
    ("fact_microplastics", "unit_id", "dim_unit", "unit_id"),
    ("fact_microplastics", "concentration_id", "dim_concentration_class", "concentration_id"),
    ("fact_microplastics", "date_id", "dim_date", "date_id"),
    ("fact_microplastics", "organization_id", "dim_organization", "organization_id"),
    ("fact_species", "location_id", "dim_location", "location_id"),
]


def _label_table(column: str) -> str:
    for name, (label, _) in LABEL_DIMENSIONS.items():
        if label == column:
            return name
    return "dim_concentration_class"


def check_constraints(star: Star) -> DataFrame:
    """One row per (table, rule) with its number of violating rows; 31 rows, zeros included."""
    checks = [quality.primary_key(star.table(t), t, PRIMARY_KEYS[t]) for t in TABLES]
    checks += [quality.not_null(star.table(t), t, LABEL_DIMENSIONS[t][0]) for t in ("dim_ocean", "dim_region")]
    fact_cols = sorted({c for t, c, _, _ in FOREIGN_KEYS if t == "fact_microplastics"})
    facts = {"fact_microplastics": star.fact(fact_cols), "fact_species": star.table("fact_species")}
    for fact_name, fact in facts.items():
        refs = [(c, star.table(d), k) for t, c, d, k in FOREIGN_KEYS if t == fact_name]
        checks.append(quality.foreign_keys(fact, fact_name, refs))
    checks += [quality.max_length(star.table(_label_table(c)), _label_table(c), c, n) for c, n in LABEL_LENGTHS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def table_counts(star: Star) -> DataFrame:
    """Row count of each of the eleven tables."""
    out = None
    for name in TABLES:
        one = star.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


class ConstraintViolation(RuntimeError):
    """The star broke a warehouse rule; nothing was published."""


def validate(star: Star) -> None:
    """Raise ``ConstraintViolation`` listing every rule with violations."""
    bad = check_constraints(star).where(F.col("n_violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']} {r['rule']}: {r['n_violations']}" for r in bad)
        raise ConstraintViolation(detail)


def new_version() -> str:
    """A sortable, unique version name."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def stage(star: Star, folder: str, names: list[str] = DIMENSIONS + FACTS) -> StoredStar:
    """Write the tables ``names`` (all eleven by default) under ``folder``, dimensions first, and return the stored star.

    Cleaned records are stored first, so cleaning runs once however many tables
    need it, and facts look their keys up in the stored dimensions.
    """
    spark = star.table("dim_ocean").sparkSession
    if isinstance(star, DerivedStar):
        star = star.staged(f"{folder}/cleaned")
    for name in names:
        _write_table(star.table(name), name, f"{folder}/{name}")
        if name in DIMENSIONS and isinstance(star, DerivedStar):
            star.use_dimension(name, spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}"))
    return StoredStar(spark, folder)


def _write_table(df: DataFrame, name: str, path: str) -> None:
    df = conform(df, name)
    if name == "fact_microplastics":
        # Clustering by date gives tight row-group statistics for date windows.
        df = df.sortWithinPartitions("date_id")
    df.write.parquet(path)


def appended(old: Star, new: Star, facts: list[str] = FACTS) -> FrameStar:
    """The dimensions of ``old`` and ``new`` together, and the tables ``facts`` of ``old`` with those of ``new`` added.

    Dimension members that ``old`` knows keep their ids; others get ids after
    its largest.  The ids of added facts continue after those of ``old``.
    """
    frames, renumbered = {}, {}
    for name in DIMENSIONS:
        ident, *natural = [f.name for f in SCHEMAS[name].fields]
        known, fresh = old.table(name), new.table(name)
        if name == "dim_date":  # its key is the date itself
            frames[name] = known.unionByName(fresh.join(known, ident, "left_anti"))
            continue
        last = known.agg(F.coalesce(F.max(ident), F.lit(0))).first()[0]
        ids = fresh.join(known.select(F.col(ident).alias("_old"), *natural), natural, "left").select(
            F.col(ident).alias("_new"), F.coalesce("_old", F.col(ident) + last).cast("int").alias(ident), F.col("_old").isNull().alias("_added"), *natural)
        frames[name] = known.unionByName(ids.filter("_added").select(ident, *natural))
        renumbered[ident] = ids.select(F.col("_new"), F.col(ident).alias("_id"))
    for name in facts:
        columns = [f.name for f in SCHEMAS[name].fields]
        last = old.table(name).agg(F.coalesce(F.max(columns[0]), F.lit(-1))).first()[0]
        added = new.table(name).withColumn(columns[0], F.col(columns[0]) + last + 1)
        for ident in (c for c in columns if c in renumbered):
            added = added.join(renumbered[ident], F.col(ident) == F.col("_new"), "left").withColumn(ident, F.col("_id")).drop("_new", "_id")
        frames[name] = old.table(name).unionByName(added.select(columns))
    return FrameStar(frames)


def write_star(star: Star, warehouse: str, mode: str = "overwrite", version: str | None = None) -> str:
    """Build and check the eleven tables outside the warehouse, then publish them together.

    The tables are staged in the session's shared checkpoint folder.  If a rule
    of ``check_constraints`` is broken there, ``ConstraintViolation`` is raised
    and the warehouse is not touched.  Checked tables are copied to a new
    version, which readers open once its manifest exists.

    ``mode='append'`` publishes the current version's rows and the new ones
    together (see ``appended``); the current version itself never changes.
    Returns the published version.
    """
    spark = star.table("dim_ocean").sparkSession
    version = version or new_version()
    staging = staging_folder(spark, version)
    staged = stage(star, f"{staging}/new")
    current = current_version(spark, warehouse) if mode == "append" else None
    if current:
        staged = stage(appended(read_star(spark, warehouse, current), staged), f"{staging}/all")
    publish(staged, warehouse, version)
    return version


def staging_folder(spark: SparkSession, version: str) -> str:
    """Where the tables of ``version`` are built before they are published."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tidewater/staging/{version}"


def publish(staged: StoredStar, warehouse: str, version: str, notes: dict[str, DataFrame] | None = None) -> None:
    """Check stored tables and copy them to ``version`` of the warehouse, with further tables ``notes``; the manifest comes last."""
    validate(staged)
    root = f"{warehouse.rstrip('/')}/v={version}"
    for name in DIMENSIONS + FACTS:
        _write_table(staged.table(name), name, f"{root}/{name}")
    for name, table in (notes or {}).items():
        table.write.parquet(f"{root}/{name}")
    table_counts(StoredStar(staged.spark, root)).coalesce(1).write.parquet(f"{root}/{MANIFEST}")


def current_version(spark: SparkSession, warehouse: str) -> str | None:
    """The newest version of ``warehouse`` whose manifest was written, or None."""
    try:
        manifests = spark.read.parquet(f"{warehouse.rstrip('/')}/v=*/{MANIFEST}")
    except Exception as err:  # no published version yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    row = manifests.select(F.regexp_extract(F.col("_metadata.file_path"), r"/v=([^/]+)/", 1).alias("v")).agg(
        F.max("v")).first()
    return row[0] if row else None


def read_star(spark: SparkSession, warehouse: str, version: str | None = None) -> StoredStar:
    """The published star (the newest complete version unless ``version`` is given)."""
    version = version or current_version(spark, warehouse)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse}")
    return StoredStar(spark, f"{warehouse.rstrip('/')}/v={version}")


SAMPLES_BY_YEAR = """
SELECT ocean, unit, year, count(*) AS n_samples, avg(measurement) AS avg_measurement
FROM fact_microplastics
LEFT JOIN dim_ocean USING (ocean_id) LEFT JOIN dim_unit USING (unit_id) LEFT JOIN dim_date USING (date_id)
WHERE (:start_date IS NULL OR full_date >= :start_date) AND (:end_date IS NULL OR full_date < :end_date)
GROUP BY ocean, unit, year
"""


def query_sql(spark: SparkSession, warehouse: str, statement: str = SAMPLES_BY_YEAR, start_date=None, end_date=None,
              version: str | None = None) -> DataFrame:
    """Run a SELECT statement over the eleven tables, by name, of one published version (the newest by default).

    Dates are Python dates or ISO strings; the statement may use them as
    ``:start_date`` and ``:end_date``, NULL if not given.  They are bound as values,
    never pasted into the statement.  Text in the tables compares ignoring case and
    accents.  The statement runs in a session of its own, so its table names hide
    none of the caller's, and a refresh that publishes meanwhile changes nothing.
    """
    star, session = read_star(spark, warehouse, version), spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in TABLES:
        table = StoredStar(session, star.path).table(name)
        text = [f.name for f in SCHEMAS[name].fields if f.dataType == T.StringType()]
        table.withColumns({c: F.collate(c, LABEL_COLLATION) for c in text}).createOrReplaceTempView(name)
    dates = {k: v if v is None else _dt.date.fromisoformat(str(v)[:10]) for k, v in (("start_date", start_date), ("end_date", end_date))}
    found = session.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=dates)
    plain = [F.collate(f"`{f.name}`", "UTF8_BINARY").alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in found.schema.fields]
    return found.select(*plain)


def stored_counts(spark: SparkSession, warehouse: str, version: str | None = None) -> DataFrame:
    """Row counts of the tables as stored, read back from storage."""
    return table_counts(read_star(spark, warehouse, version))


__all__ = ["check_constraints", "table_counts", "validate", "write_star", "read_star", "current_version",
           "stored_counts", "ConstraintViolation", "FrameStar"]
