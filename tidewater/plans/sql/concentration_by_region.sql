-- Mean and count per class text for the 20 region classes with most samples.
WITH kept AS (
    SELECT lower(strip_accents(region)) AS k, substr(min(CASE WHEN region = upper(region) THEN '1' ELSE '0' END || CASE WHEN region = lower(region) THEN '1' ELSE '0' END || region), 3) AS label, count(*) AS n
    FROM clean_samples WHERE region IS NOT NULL
    GROUP BY 1
    ORDER BY n DESC, lower(strip_accents(label))
    LIMIT 20
)
SELECT k.label AS region, substr(min(CASE WHEN s.concentration_class_text = upper(s.concentration_class_text) THEN '1' ELSE '0' END || CASE WHEN s.concentration_class_text = lower(s.concentration_class_text) THEN '1' ELSE '0' END || s.concentration_class_text), 3) AS class_text,
       avg(s.measurement) AS avg_measurement, count(*) AS n_samples
FROM clean_samples s JOIN kept k ON lower(strip_accents(s.region)) = k.k
WHERE s.concentration_class_range IS NOT NULL AND s.concentration_class_text IS NOT NULL
GROUP BY k.label, lower(strip_accents(s.concentration_class_text))
