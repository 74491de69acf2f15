-- The critical-zone table: region and ocean totals without NULL regions.
SELECT substr(min(CASE WHEN region = upper(region) THEN '1' ELSE '0' END || CASE WHEN region = lower(region) THEN '1' ELSE '0' END || region), 3) AS region, substr(min(CASE WHEN ocean = upper(ocean) THEN '1' ELSE '0' END || CASE WHEN ocean = lower(ocean) THEN '1' ELSE '0' END || ocean), 3) AS ocean, sum(measurement) AS sum_measurements, count(*) AS n_samples
FROM clean_samples
WHERE region IS NOT NULL
GROUP BY lower(strip_accents(region)), lower(strip_accents(ocean))
