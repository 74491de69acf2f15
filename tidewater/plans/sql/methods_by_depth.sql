-- Samples per depth band (en dash, with Unknown) and lower-cased method.
SELECT CASE WHEN water_sample_depth IS NULL THEN 'Unknown' WHEN water_sample_depth < 5 THEN '0–5m'
            WHEN water_sample_depth < 20 THEN '5–20m' WHEN water_sample_depth < 50 THEN '20–50m'
            WHEN water_sample_depth < 200 THEN '50–200m' ELSE '200m+' END AS depth_band,
       min(trim(lower(sampling_method))) AS sampling_method, count(*) AS n_samples
FROM clean_samples
GROUP BY 1, strip_accents(trim(lower(sampling_method)))
