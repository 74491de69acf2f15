-- Every sample of the 10 region classes with the largest total measurement.
WITH totals AS (
    SELECT lower(strip_accents(region)) AS k, sum(measurement) AS total, substr(min(CASE WHEN region = upper(region) THEN '1' ELSE '0' END || CASE WHEN region = lower(region) THEN '1' ELSE '0' END || region), 3) AS label
    FROM clean_samples WHERE region IS NOT NULL
    GROUP BY 1
    ORDER BY total DESC NULLS LAST, lower(strip_accents(label))
    LIMIT 10
)
SELECT s.region, s.measurement
FROM clean_samples s JOIN totals t ON lower(strip_accents(s.region)) = t.k
