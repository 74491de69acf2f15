-- Pair rows per region class in pollution quartile 4 and species quartile 4, by NTILE over all pairs.
WITH loc AS (
    SELECT row_number() OVER (ORDER BY latitude, longitude) AS location_id, latitude, longitude
    FROM (SELECT latitude, longitude FROM clean_samples UNION SELECT latitude, longitude FROM clean_species)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
aligned AS (
    SELECT coalesce(s.latitude, p.latitude) AS latitude, coalesce(s.longitude, p.longitude) AS longitude,
           p.species_count
    FROM clean_samples s
    FULL OUTER JOIN clean_species p
      ON s.latitude IS NOT DISTINCT FROM p.latitude AND s.longitude IS NOT DISTINCT FROM p.longitude
),
fs AS (SELECT l.location_id, a.species_count FROM aligned a JOIN loc l USING (latitude, longitude)),
fm AS (SELECT l.location_id, s.region, s.measurement FROM clean_samples s JOIN loc l USING (latitude, longitude)),
loc_mean AS (SELECT location_id, avg(measurement) AS loc_mean FROM fm GROUP BY 1),
classes AS (
    SELECT region, substr(min(CASE WHEN region = upper(region) THEN '1' ELSE '0' END || CASE WHEN region = lower(region) THEN '1' ELSE '0' END || region) OVER (PARTITION BY lower(strip_accents(region))), 3) AS cls
    FROM (SELECT DISTINCT region FROM clean_samples WHERE region IS NOT NULL)
),
pair AS (
    SELECT fs.location_id, lm.loc_mean, fs.species_count, c.cls AS region, lower(strip_accents(c.cls)) AS rk
    FROM fs JOIN fm ON fs.location_id = fm.location_id
    JOIN loc_mean lm ON lm.location_id = fs.location_id
    LEFT JOIN classes c ON fm.region = c.region
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, species_count, rk) AS j FROM pair
),
ranked AS (
    SELECT *,
        ntile(4) OVER (ORDER BY loc_mean NULLS FIRST, location_id, species_count NULLS FIRST, rk NULLS FIRST, j) AS q_micro,
        ntile(4) OVER (ORDER BY species_count NULLS FIRST, location_id, rk NULLS FIRST, j) AS q_species
    FROM numbered
)
SELECT region, count(*) AS n_high_high
FROM ranked
WHERE q_micro = 4 AND q_species = 4 AND region IS NOT NULL
GROUP BY region
