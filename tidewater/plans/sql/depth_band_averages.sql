-- Mean measurement and count per depth band, hyphen spelling, known depths only.
SELECT CASE WHEN water_sample_depth < 5 THEN '0-5m' WHEN water_sample_depth < 20 THEN '5-20m'
            WHEN water_sample_depth < 50 THEN '20-50m' WHEN water_sample_depth < 200 THEN '50-200m'
            ELSE '200m+' END AS depth_band,
       avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM clean_samples
WHERE water_sample_depth IS NOT NULL
GROUP BY 1
