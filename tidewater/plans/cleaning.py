"""Cleaning of delivered sample and species records (one projection, no shuffle)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import (
    blank_to_null,
    canonicalize,
    null_missing,
    parse_date,
    parse_decimal,
    parse_integral,
    strip,
    title_case,
)
from tidewater.rules import BLANK_LABELS

# Rules are part of the plan, so their tables are bounded; a larger one is refused.
MAX_RULES = 10_000

ALIASED_COLUMNS = ("region", "sampling_method", "unit", "concentration_class_range")

# How text columns with numbers and dates are read, once missing-value tokens are NULL.
SAMPLE_PARSERS = {"sample_date": parse_date, "water_sample_depth": parse_decimal}
SPECIES_PARSERS = {"species_count": parse_integral}

CLEAN_SAMPLE_COLUMNS = [
    "sample_id", "latitude", "longitude", "ocean", "region", "marine_setting", "sampling_method",
    "water_sample_depth", "unit", "concentration_class_range", "concentration_class_text",
    "measurement", "organization", "full_date",
]


@dataclass
class CleaningRules:
    """Whole-value label rewrites per column and default depths per cleaned method."""

    aliases: dict[str, dict[str, str]] = field(default_factory=dict)
    depth_defaults: dict[str, float] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, label_aliases: DataFrame, depth_defaults: DataFrame, max_rows: int = MAX_RULES) -> "CleaningRules":
        """Read the rule tables, one rule per key: of repeated keys the smallest value counts."""
        rules = cls()
        aliases = label_aliases.groupBy("column_name", "raw_value").agg(F.min("canonical_value").alias("value"))
        defaults = depth_defaults.groupBy("sampling_method").agg(F.min(F.col("default_depth").cast("double")).alias("value"))
        read = [t.limit(max_rows + 1).collect() for t in (aliases, defaults)]
        if max(map(len, read)) > max_rows:
            raise ValueError(f"a cleaning rule table holds more than {max_rows} rules")
        for row in read[0]:
            rules.aliases.setdefault(row["column_name"], {})[row["raw_value"]] = row["value"]
        rules.depth_defaults = {r["sampling_method"]: r["value"] for r in read[1]}
        return rules


def _rewrite(df: DataFrame, column: str, rules: CleaningRules) -> DataFrame:
    return df.withColumn(column, canonicalize(column, rules.aliases.get(column, {})))


def _impute_depth(df: DataFrame, rules: CleaningRules) -> DataFrame:
    if not rules.depth_defaults:
        return df
    default = F.try_element_at(_depth_map(rules.depth_defaults), F.col("sampling_method"))
    return df.withColumn("water_sample_depth", F.coalesce("water_sample_depth", default))


def _depth_map(defaults: dict[str, float]):
    pairs = []
    for method, depth in sorted(defaults.items()):
        pairs += [F.lit(method), F.lit(float(depth))]
    return F.create_map(*pairs)


def clean_samples(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean delivered sample records; one output row per input row, repeats kept.

    Missing-value tokens become NULL first.  Ocean and region are stripped and
    their blank spellings nulled; region is then rewritten through the aliases.
    Setting and organization are stripped.  The method is stripped, title-cased
    and rewritten, in that order, before a missing depth takes the default for
    the cleaned method.  Unit and class range are rewritten as delivered; class
    text is title-cased.  Depth is parsed with a decimal comma allowed, and the
    date is the first layout that gives a real calendar date.
    """
    s = raw.select(
        "sample_id",
        "latitude",
        "longitude",
        blank_to_null(null_missing("ocean"), BLANK_LABELS).alias("ocean"),
        blank_to_null(null_missing("region"), BLANK_LABELS).alias("region"),
        strip(null_missing("marine_setting")).alias("marine_setting"),
        title_case(strip(null_missing("sampling_method"))).alias("sampling_method"),
        SAMPLE_PARSERS["water_sample_depth"](null_missing("water_sample_depth")).alias("water_sample_depth"),
        null_missing("unit").alias("unit"),
        null_missing("concentration_class_range").alias("concentration_class_range"),
        title_case(null_missing("concentration_class_text")).alias("concentration_class_text"),
        "measurement",
        strip(null_missing("organization")).alias("organization"),
        SAMPLE_PARSERS["sample_date"](null_missing("sample_date")).alias("full_date"),
    )
    for column in ALIASED_COLUMNS:
        s = _rewrite(s, column, rules)
    s = _impute_depth(s, rules)
    return s.select(*CLEAN_SAMPLE_COLUMNS)


def clean_species(raw: DataFrame) -> DataFrame:
    """Clean species-richness records: coordinates unchanged, count as an integer."""
    return raw.select(
        "record_id",
        "latitude",
        "longitude",
        SPECIES_PARSERS["species_count"](null_missing(F.col("species_count").cast("string"))).alias("species_count"),
    )
