-- One row per distinct sampling date with its yyyymmdd key.
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day
FROM (SELECT DISTINCT full_date FROM clean_samples WHERE full_date IS NOT NULL)
