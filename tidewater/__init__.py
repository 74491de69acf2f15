"""tidewater: a Spark warehouse for marine microplastics and species richness.

The package reads delivered sample and species records, cleans them, models
them as a star schema with checked keys, and answers the analytical questions
asked of that warehouse (regional hotspots, depth and method effects, yearly
and seasonal trends, and the zones where heavy pollution meets high or low
species richness).  Every step is a DataFrame-to-DataFrame function, so
Catalyst plans each report end to end and nothing passes through the driver.

Layout:

- ``functions``: column expressions (stripping, title case, date and number
  parsing, depth bands).
- ``operators``: generic relational building blocks (surrogate keys, global
  running sums and tiles, top-n, pivots, profiling, constraint checks).
- ``sources``: raw CSV and Parquet inputs, the Parquet and JDBC warehouse,
  CSV exports.
- ``plans``: the marine jobs themselves (cleaning, star build, queries,
  reports, the full refresh).
- ``streaming``: the incremental cleaning and running totals.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
