-- Distinct complete coordinate pairs of both inputs, numbered by latitude then longitude.
SELECT CAST(row_number() OVER (ORDER BY latitude, longitude) AS INTEGER) AS location_id, latitude, longitude
FROM (SELECT latitude, longitude FROM clean_samples UNION SELECT latitude, longitude FROM clean_species)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
