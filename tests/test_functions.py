"""Column expressions against Python's own string rules and hand-worked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import depth_band, null_missing, parse_date, parse_decimal, parse_integral, strip, title_case
from tidewater.rules import DEPTH_BANDS_EN_DASH, DEPTH_BANDS_HYPHEN

# Made-up label spellings with the kinds of dirt delivered files carry.
TEXTS = ["  manta net ", "\tHand picking\xa0", "stainless-steel sampler", " stainless steel spatula", "",
         "   ", "o'brien net", "pvc cylinder 2x", "Río de la Plata", "VAN VEEN grab", "x ", "a-b-c"]


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_matches_python(spark):
    got = [r[0] for r in _one_column(spark, TEXTS).select(strip("v")).collect()]
    assert got == [t.strip() for t in TEXTS]


def test_title_case_matches_python(spark):
    got = [r[0] for r in _one_column(spark, TEXTS).select(title_case("v")).collect()]
    assert got == [t.title() for t in TEXTS]


def test_title_case_keeps_null(spark):
    assert _one_column(spark, [None]).select(title_case("v")).first()[0] is None


def test_missing_tokens_are_exact(spark):
    values = ["NA", " NA", "nan", "NaN ", "#N/A N/A", "value", None]
    got = [r[0] for r in _one_column(spark, values).select(null_missing("v")).collect()]
    assert got == [None, " NA", None, "NaN ", None, "value", None]


def test_parse_decimal(spark):
    values = ["0,2", " 0.25 ", "-1", "unknown", "", "1e3", "NaN", None]
    got = [r[0] for r in _one_column(spark, values).select(parse_decimal("v")).collect()]
    assert got == [0.2, 0.25, -1.0, None, None, 1000.0, None, None]


def test_parse_integral(spark):
    values = ["12.0", " 45", "1.5", "-", "99999999999", "-3", None]
    got = [r[0] for r in _one_column(spark, values).select(parse_integral("v")).collect()]
    assert got == [12, 45, None, None, None, -3, None]


def test_parse_date_layouts(spark):
    values = ["01-15-2020", "2/3/2020", "2021-02-03", "7/4/2021 12:00:00 AM", "2019/3/5", "March 5, 2019",
              " 12-31-2021 ", "13-45-2019", "2/30/2019", "unknown", None]
    got = [r[0] for r in _one_column(spark, values).select(parse_date("v")).collect()]
    assert got == [dt.date(2020, 1, 15), dt.date(2020, 2, 3), dt.date(2021, 2, 3), dt.date(2021, 7, 4),
                   dt.date(2019, 3, 5), dt.date(2019, 3, 5), dt.date(2021, 12, 31), None, None, None, None]


def test_depth_bands(spark):
    values = [-1.0, 0.0, 4.99, 5.0, 19.9, 20.0, 50.0, 199.5, 200.0, None]
    df = _one_column(spark, values, "double")
    hyphen = [r[0] for r in df.select(depth_band("v", DEPTH_BANDS_HYPHEN)).collect()]
    dash = [r[0] for r in df.select(depth_band("v", DEPTH_BANDS_EN_DASH, "Unknown")).collect()]
    assert hyphen == ["0-5m", "0-5m", "0-5m", "5-20m", "5-20m", "20-50m", "50-200m", "50-200m", "200m+", None]
    assert dash[-1] == "Unknown" and dash[3] == "5–20m"


def test_expressions_stay_in_the_jvm(spark):
    plan = _one_column(spark, TEXTS).select(title_case("v"), strip("v"), parse_date(F.col("v")))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
