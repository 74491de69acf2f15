-- Each species-fact row with each sample at its location; species rows without samples kept.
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
fs AS (SELECT l.location_id, a.species_count, l.latitude, l.longitude FROM aligned a JOIN loc l USING (latitude, longitude)),
fm AS (SELECT l.location_id, s.region, s.ocean, s.measurement, s.water_sample_depth, s.full_date
       FROM clean_samples s JOIN loc l USING (latitude, longitude))
SELECT fm.region, fm.ocean, CAST(fs.location_id AS INTEGER) AS location_id, fs.species_count, fm.measurement,
       fm.water_sample_depth, fs.latitude, fs.longitude, fm.full_date
FROM fs LEFT JOIN fm ON fs.location_id = fm.location_id
