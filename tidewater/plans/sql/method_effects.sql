-- Mean, sample standard deviation and count per sampling method class; top 10 by mean.
SELECT substr(min(CASE WHEN sampling_method = upper(sampling_method) THEN '1' ELSE '0' END || CASE WHEN sampling_method = lower(sampling_method) THEN '1' ELSE '0' END || sampling_method), 3) AS sampling_method, avg(measurement) AS avg_microplastics,
       stddev_samp(measurement) AS sd_micro, count(*) AS n_samples
FROM clean_samples
GROUP BY lower(strip_accents(sampling_method))
ORDER BY avg_microplastics DESC NULLS LAST, lower(strip_accents(substr(min(CASE WHEN sampling_method = upper(sampling_method) THEN '1' ELSE '0' END || CASE WHEN sampling_method = lower(sampling_method) THEN '1' ELSE '0' END || sampling_method), 3))) NULLS LAST
LIMIT 10
