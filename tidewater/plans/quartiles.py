"""Pollution and species-richness quartiles over location pairs, without building the pairs.

A pair row joins one species-fact row with one sample-fact row at the same
location.  A location with m samples and s species rows has m*m*s pair rows,
so the pair table grows quadratically with a busy site.  The quartiles only
depend on each pair's sort keys, so pair rows that agree on every key are
counted as one weighted group:

1. species-fact rows are counted per (location, species count), sample-fact
   rows per (location, region class); their product is the group weight w;
2. exclusive running sums of w give each group's first position ``a`` in the
   pollution order and ``b`` in the species order (``running_total``, which
   works bucket by bucket over the whole cluster);
3. with N pair rows, tile t starts at ``lo(t) = (t-1)*(N div 4) + min(t-1, N mod 4)``
   (the first N mod 4 tiles get one extra row, as SQL ``NTILE`` does);
4. the j-th row of a group sits at ``a+j`` and ``b+j``, so the rows of a group
   in pollution tile p and species tile s number
   ``max(0, min(w, lo(p+1)-a, lo(s+1)-b) - max(0, lo(p)-a, lo(s)-b))``.

Orders, all ascending with NULLs first: pollution by (location mean,
latitude, longitude, species count, region); species by (species count,
latitude, longitude, region).  ``location_id`` follows (latitude, longitude),
and regions compare ignoring case and accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.fanout import replicate
from tidewater.operators.labels import class_key
from tidewater.operators.numbering import running_total
from tidewater.plans.queries import with_class
from tidewater.plans.star import Star


def pair_groups(star: Star) -> DataFrame:
    """Weighted groups of identical pair rows: location, region, loc_mean, species_count, weight."""
    fm = star.fact(["location_id", "region_id", "measurement"]).where(F.col("location_id").isNotNull())
    fm = with_class(star, fm, "dim_region")
    loc_mean = fm.groupBy("location_id").agg(F.avg("measurement").alias("loc_mean"))
    n_samples = fm.groupBy("location_id", "region").agg(F.count(F.lit(1)).alias("_nm"))
    n_species = (
        star.table("fact_species").where(F.col("location_id").isNotNull())
        .groupBy("location_id", "species_count").agg(F.count(F.lit(1)).alias("_ns"))
    )
    return (
        n_species.join(n_samples, "location_id").join(loc_mean, "location_id")
        .select("location_id", "region", "loc_mean", "species_count", (F.col("_ns") * F.col("_nm")).alias("_w"))
    )


def _region_order() -> Column:
    return F.asc_nulls_first(class_key(F.col("region")))


def tiled_groups(star: Star) -> tuple[DataFrame, int]:
    """The weighted groups with running positions ``_a`` and ``_b``, and the pair count N."""
    groups = pair_groups(star)
    micro = [F.asc_nulls_first("loc_mean"), F.asc("location_id"), F.asc_nulls_first("species_count"), _region_order()]
    species = [F.asc_nulls_first("species_count"), F.asc("location_id"), _region_order()]
    positioned = running_total(groups, micro, "_a", weight="_w")
    positioned = running_total(positioned, species, "_b", weight="_w")
    total = groups.agg(F.sum("_w")).first()[0] or 0
    return positioned, int(total)


def _starts(n: int) -> list[int]:
    q, r = divmod(n, 4)
    return [(t - 1) * q + min(t - 1, r) for t in range(1, 6)]


def tile_count(p: int, s: int, n: int) -> Column:
    """Rows of each group that fall in pollution tile ``p`` and species tile ``s``."""
    lo = _starts(n)
    a, b, w = F.col("_a"), F.col("_b"), F.col("_w")
    upper = F.least(w, F.lit(lo[p]) - a, F.lit(lo[s]) - b)
    lower = F.greatest(F.lit(0).cast("long"), F.lit(lo[p - 1]) - a, F.lit(lo[s - 1]) - b)
    return F.greatest(F.lit(0).cast("long"), upper - lower)


def critical_counts(star: Star, p: int, s: int, out: str) -> DataFrame:
    """Pair rows per region class in pollution tile ``p`` and species tile ``s``."""
    positioned, n = tiled_groups(star)
    return _critical(positioned, n, p, s, out)


def _critical(positioned: DataFrame, n: int, p: int, s: int, out: str) -> DataFrame:
    counted = positioned.where(F.col("region").isNotNull()).withColumn("_k", tile_count(p, s, n))
    g = counted.groupBy("region").agg(F.sum("_k").alias(out)).where(F.col(out) > 0)
    return g.orderBy(F.desc(out), F.asc(class_key(F.col("region"))))


def critical_high_high(star: Star) -> DataFrame:
    """Per region, pair rows in the top pollution quartile and the top species quartile.

    Tiles are cut over all pair rows before NULL regions are dropped, and the
    counts are pair rows rather than locations.
    """
    return critical_counts(star, 4, 4, "n_high_high")


def critical_low_high(star: Star) -> DataFrame:
    """Per region, pair rows in the top pollution quartile and the lowest species quartile.

    A location with samples but no species data has a NULL count, which sorts
    first and so counts as low richness.
    """
    return critical_counts(star, 4, 1, "n_low_high")


def location_quartile_pairs(star: Star) -> DataFrame:
    """Every pair row with its pollution tile ``q_micro`` and species tile ``q_species``.

    Within a group the tiles change at most three times in each order, so a
    group splits into at most seven segments of constant tiles; each segment is
    then expanded to its rows with a balanced fan-out.
    """
    positioned, n = tiled_groups(star)
    lo = _starts(n)
    a, b, w = F.col("_a"), F.col("_b"), F.col("_w")
    cuts = [F.lit(0).cast("long"), w] + [F.lit(lo[t]) - a for t in (1, 2, 3)] + [F.lit(lo[t]) - b for t in (1, 2, 3)]
    points = F.array_sort(F.array_distinct(F.filter(F.array(*cuts), lambda x: (x >= 0) & (x <= w))))
    segments = F.arrays_zip(F.slice(points, 1, F.size(points) - 1).alias("start"),
                            F.slice(points, 2, F.size(points)).alias("stop"))

    def tile(pos: Column) -> Column:
        return (F.lit(1) + (pos >= lo[1]).cast("int") + (pos >= lo[2]).cast("int") + (pos >= lo[3]).cast("int"))

    seg = positioned.select("location_id", "region", "loc_mean", "species_count", "_a", "_b",
                            F.explode(segments).alias("_seg"))
    seg = seg.select(
        "location_id", "region", "loc_mean", "species_count",
        tile(F.col("_a") + F.col("_seg.start")).alias("q_micro"),
        tile(F.col("_b") + F.col("_seg.start")).alias("q_species"),
        (F.col("_seg.stop") - F.col("_seg.start")).alias("_n"),
    )
    return replicate(seg, "_n").drop("_n")
