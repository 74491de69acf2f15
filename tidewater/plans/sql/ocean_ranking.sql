-- Total, mean and count per ocean class; NULL ocean is a group.
SELECT substr(min(CASE WHEN ocean = upper(ocean) THEN '1' ELSE '0' END || CASE WHEN ocean = lower(ocean) THEN '1' ELSE '0' END || ocean), 3) AS ocean, sum(measurement) AS total_microplastics, avg(measurement) AS avg_microplastics,
       count(*) AS n_samples
FROM clean_samples
GROUP BY lower(strip_accents(ocean))
