-- Count, total and mean per organization class; NULL organization is a group.
SELECT substr(min(CASE WHEN organization = upper(organization) THEN '1' ELSE '0' END || CASE WHEN organization = lower(organization) THEN '1' ELSE '0' END || organization), 3) AS organization, count(*) AS n_samples, sum(measurement) AS total_microplastics,
       avg(measurement) AS avg_microplastics
FROM clean_samples
GROUP BY lower(strip_accents(organization))
