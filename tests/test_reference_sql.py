"""Each query with a reference statement returns the statement's rows (as a multiset)."""

from __future__ import annotations

import pytest

from tidewater.plans import jobs
from tidewater.plans.sql import names, reference_sql

from warehouse_helpers import as_bag, data_dir, duck, fold

# Queries whose label columns group spellings ignoring case and accents.
LABEL_COLUMNS = {
    "region_averages": [0], "region_ocean_totals": [0, 1], "critical_zones_table": [0, 1],
    "method_effects": [0], "concentration_by_region": [0, 1], "ocean_ranking": [0],
    "organization_activity": [0], "methods_by_year": [1], "methods_by_depth": [1],
    "marine_setting_ranking": [0], "critical_high_high": [0], "critical_low_high": [0],
}


def _folded(rows, cols):
    out = []
    for row in rows:
        row = list(row)
        for c in cols:
            row[c] = fold(row[c])
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_query_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).sql(reference_sql(name)).fetchall()
    cols = LABEL_COLUMNS.get(name, [])
    assert as_bag(_folded(got, cols)) == as_bag(_folded(want, cols))
