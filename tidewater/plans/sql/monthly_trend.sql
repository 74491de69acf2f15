-- Mean and count per calendar month over all years.
SELECT CAST(month(full_date) AS INTEGER) AS month, avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM clean_samples WHERE full_date IS NOT NULL
GROUP BY 1
