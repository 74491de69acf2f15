-- Dated samples per year and sampling method class.
SELECT CAST(year(full_date) AS INTEGER) AS year, substr(min(CASE WHEN sampling_method = upper(sampling_method) THEN '1' ELSE '0' END || CASE WHEN sampling_method = lower(sampling_method) THEN '1' ELSE '0' END || sampling_method), 3) AS sampling_method, count(*) AS n_samples
FROM clean_samples WHERE full_date IS NOT NULL
GROUP BY 1, lower(strip_accents(sampling_method))
