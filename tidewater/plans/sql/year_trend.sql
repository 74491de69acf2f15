-- Mean, total and count per sampling year of dated samples.
SELECT CAST(year(full_date) AS INTEGER) AS year, avg(measurement) AS avg_microplastics,
       sum(measurement) AS total_microplastics, count(*) AS n_samples
FROM clean_samples WHERE full_date IS NOT NULL
GROUP BY 1
