-- Top 10 marine setting classes by mean measurement.
SELECT substr(min(CASE WHEN marine_setting = upper(marine_setting) THEN '1' ELSE '0' END || CASE WHEN marine_setting = lower(marine_setting) THEN '1' ELSE '0' END || marine_setting), 3) AS marine_setting, avg(measurement) AS avg_microplastics,
       sum(measurement) AS total_microplastics, count(*) AS n_samples
FROM clean_samples WHERE marine_setting IS NOT NULL
GROUP BY lower(strip_accents(marine_setting))
ORDER BY avg_microplastics DESC NULLS LAST, lower(strip_accents(substr(min(CASE WHEN marine_setting = upper(marine_setting) THEN '1' ELSE '0' END || CASE WHEN marine_setting = lower(marine_setting) THEN '1' ELSE '0' END || marine_setting), 3)))
LIMIT 10
