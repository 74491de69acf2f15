-- Cleaned samples in DuckDB: the reference statement for clean_samples.
-- Reads plastic_samples, label_aliases and depth_defaults.
WITH tokens AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                   '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t
),
raw AS (
    SELECT
        sample_id, latitude, longitude,
        CASE WHEN ocean IN (SELECT t FROM tokens) THEN NULL ELSE ocean END AS ocean,
        CASE WHEN region IN (SELECT t FROM tokens) THEN NULL ELSE region END AS region,
        CASE WHEN marine_setting IN (SELECT t FROM tokens) THEN NULL ELSE marine_setting END AS marine_setting,
        CASE WHEN sampling_method IN (SELECT t FROM tokens) THEN NULL ELSE sampling_method END AS sampling_method,
        CASE WHEN water_sample_depth IN (SELECT t FROM tokens) THEN NULL ELSE water_sample_depth END AS water_sample_depth,
        CASE WHEN unit IN (SELECT t FROM tokens) THEN NULL ELSE unit END AS unit,
        CASE WHEN concentration_class_range IN (SELECT t FROM tokens) THEN NULL ELSE concentration_class_range END AS concentration_class_range,
        CASE WHEN concentration_class_text IN (SELECT t FROM tokens) THEN NULL ELSE concentration_class_text END AS concentration_class_text,
        measurement,
        CASE WHEN organization IN (SELECT t FROM tokens) THEN NULL ELSE organization END AS organization,
        CASE WHEN sample_date IN (SELECT t FROM tokens) THEN NULL ELSE sample_date END AS sample_date
    FROM plastic_samples
),
stripped AS (
    SELECT
        sample_id, latitude, longitude,
        regexp_replace(ocean, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS ocean,
        regexp_replace(region, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS region,
        regexp_replace(marine_setting, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS marine_setting,
        regexp_replace(sampling_method, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS sampling_method,
        regexp_replace(water_sample_depth, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS water_sample_depth,
        unit, concentration_class_range, concentration_class_text, measurement,
        regexp_replace(organization, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS organization,
        regexp_replace(sample_date, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS sample_date
    FROM raw
),
titled AS (
    SELECT
        sample_id, latitude, longitude,
        CASE WHEN ocean IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE ocean END AS ocean,
        CASE WHEN region IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE region END AS region,
        marine_setting,
        array_to_string(list_transform(regexp_extract_all(sampling_method, '(\p{L}+|\P{L}+)'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS sampling_method,
        try_cast(replace(nullif(water_sample_depth, ''), ',', '.') AS DOUBLE) AS depth_value,
        unit, concentration_class_range,
        array_to_string(list_transform(regexp_extract_all(concentration_class_text, '(\p{L}+|\P{L}+)'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS concentration_class_text,
        measurement, organization,
        CAST(try_strptime(nullif(sample_date, ''), ['%m-%d-%Y', '%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p',
                                                    '%Y/%m/%d', '%B %d, %Y']) AS DATE) AS full_date
    FROM stripped
),
aliased AS (
    SELECT
        t.sample_id, t.latitude, t.longitude, t.ocean,
        coalesce(ar.canonical_value, t.region) AS region,
        t.marine_setting,
        coalesce(am.canonical_value, t.sampling_method) AS sampling_method,
        CASE WHEN isnan(t.depth_value) THEN NULL ELSE t.depth_value END AS depth_value,
        coalesce(au.canonical_value, t.unit) AS unit,
        coalesce(ac.canonical_value, t.concentration_class_range) AS concentration_class_range,
        t.concentration_class_text, t.measurement, t.organization, t.full_date
    FROM titled t
    LEFT JOIN (SELECT DISTINCT raw_value, canonical_value FROM label_aliases WHERE column_name = 'region') ar
        ON t.region = ar.raw_value
    LEFT JOIN (SELECT DISTINCT raw_value, canonical_value FROM label_aliases WHERE column_name = 'sampling_method') am
        ON t.sampling_method = am.raw_value
    LEFT JOIN (SELECT DISTINCT raw_value, canonical_value FROM label_aliases WHERE column_name = 'unit') au
        ON t.unit = au.raw_value
    LEFT JOIN (SELECT DISTINCT raw_value, canonical_value FROM label_aliases WHERE column_name = 'concentration_class_range') ac
        ON t.concentration_class_range = ac.raw_value
)
SELECT
    a.sample_id, a.latitude, a.longitude, a.ocean, a.region, a.marine_setting, a.sampling_method,
    coalesce(a.depth_value, CAST(d.default_depth AS DOUBLE)) AS water_sample_depth,
    a.unit, a.concentration_class_range, a.concentration_class_text, a.measurement, a.organization, a.full_date
FROM aliased a
LEFT JOIN depth_defaults d ON a.sampling_method = d.sampling_method
