"""Fixed vocabulary of the marine warehouse: headers, tokens, formats, bands.

Rewrites of labels and depth defaults are data (the ``label_aliases`` and
``depth_defaults`` tables) and are not repeated here.
"""

from __future__ import annotations

# Field values that count as missing in every delivered column, matched on the
# whole field before any trimming (the usual NA spellings of CSV exports).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Values of ocean and region that mean "no label" once stripped.
BLANK_LABELS = ["", "nan", "NaN", "None"]

# Delivered sample headers and the column each one feeds.
SAMPLE_HEADERS = {
    "OBJECTID": "sample_id",
    "Latitude (degree)": "latitude",
    "Longitude(degree)": "longitude",
    "Ocean": "ocean",
    "Region": "region",
    "Marine Setting": "marine_setting",
    "Sampling Method": "sampling_method",
    "Water Sample Depth (m)": "water_sample_depth",
    "Unit": "unit",
    "Concentration class range": "concentration_class_range",
    "Concentration class text": "concentration_class_text",
    "Microplastics measurement": "measurement",
    "ORGANIZATION": "organization",
    "Date (MM-DD-YYYY)": "sample_date",
}

# Delivered species headers and the column each one feeds.
SPECIES_HEADERS = {
    "record_id": "record_id",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Species Count": "species_count",
}

# Sampling-date layouts, tried in this order; the first real calendar date wins.
DATE_FORMATS = [
    "M-d-yyyy",
    "M/d/yyyy",
    "yyyy-M-d",
    "M/d/yyyy h:mm:ss a",
    "yyyy/M/d",
    "MMMM d, yyyy",
]

# Upper bounds (exclusive, metres) of the water-depth bands and their names.
DEPTH_EDGES = [5.0, 20.0, 50.0, 200.0]
DEPTH_BANDS_HYPHEN = ["0-5m", "5-20m", "20-50m", "50-200m", "200m+"]
DEPTH_BANDS_EN_DASH = ["0–5m", "5–20m", "20–50m", "50–200m", "200m+"]
UNKNOWN_BAND = "Unknown"

# Concentration classes from lowest to highest, and their wide-table columns.
CLASS_TEXT_ORDER = ["Very Low", "Low", "Medium", "High", "Very High"]
CLASS_TEXT_COLUMNS = ["very_low", "low", "medium", "high", "very_high"]

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Case- and accent-insensitive comparison used when reports group by a label.
LABEL_COLLATION = "UNICODE_CI_AI"

# Warehouse text-length limits per label column.
LABEL_LENGTHS = {
    "ocean": 255,
    "region": 255,
    "marine_setting": 255,
    "sampling_method": 255,
    "unit": 255,
    "concentration_class_range": 64,
    "concentration_class_text": 255,
    "organization": 255,
}
