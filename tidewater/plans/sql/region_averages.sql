-- Top 10 regions by mean measurement (labels grouped ignoring case and accents).
SELECT substr(min(CASE WHEN region = upper(region) THEN '1' ELSE '0' END || CASE WHEN region = lower(region) THEN '1' ELSE '0' END || region), 3) AS region, avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM clean_samples
WHERE region IS NOT NULL
GROUP BY lower(strip_accents(region))
ORDER BY avg_microplastics DESC NULLS LAST, lower(strip_accents(substr(min(CASE WHEN region = upper(region) THEN '1' ELSE '0' END || CASE WHEN region = lower(region) THEN '1' ELSE '0' END || region), 3)))
LIMIT 10
