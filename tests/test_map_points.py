"""Map points equal a ranking of the pair rows, also with one very busy site."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import queries, reports
from tidewater.plans.star import SCHEMAS, FrameStar

from warehouse_helpers import as_bag


def _star(spark):
    # Made-up rows: site 1 is busy, site 2 has no samples, site 3 no species, site 4 lies off the map.
    rows = {
        "dim_location": [(1, 10.0, 200.0), (2, 5.0, 5.0), (3, 6.0, 6.0), (4, 99.0, 0.0)],
        "fact_species": [(i, 1, 7 if i % 2 else None) for i in range(30)] + [(40, 2, 9), (41, 4, 50), (42, None, 60)],
        "dim_region": [(1, "Sound")],
        "dim_ocean": [(1, "Ocean")],
    }
    samples = [(1, 2.5), (1, 1.0), (1, None), (3, 80.0), (4, 90.0), (None, 70.0)] + [(1, 0.5)] * 20
    empty = [None] * 12
    facts = []
    for i, (site, amount) in enumerate(samples):
        row = dict(zip([f.name for f in SCHEMAS["fact_microplastics"].fields], empty))
        row.update(unique_id=i, location_id=site, region_id=1, ocean_id=1, measurement=amount)
        facts.append(tuple(row.values()))
    rows["fact_microplastics"] = facts
    return FrameStar({name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})


def test_map_points_equal_ranked_pairs(spark):
    star = _star(spark)
    pairs = queries.paired_observations(star).where("latitude between -90 and 90").withColumn(
        "longitude", F.expr("if(longitude > 180, longitude - 360, longitude)")).collect()
    for top in (3, 200):
        expected = []
        for layer, value in (("species", "species_count"), ("microplastics", "measurement")):
            ranked = sorted((-p[value], p["latitude"], p["longitude"]) for p in pairs if p[value] is not None)
            expected += [(layer, lat, lon, float(-v)) for v, lat, lon in ranked[:top]]
        found = reports.map_points(star, top)
        assert as_bag(found.select("layer", "latitude", "longitude", "value").collect()) == as_bag(expected)
