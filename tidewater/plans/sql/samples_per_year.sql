-- Number of dated samples per year.
SELECT CAST(year(full_date) AS INTEGER) AS year, count(*) AS n_samples
FROM clean_samples WHERE full_date IS NOT NULL
GROUP BY 1
