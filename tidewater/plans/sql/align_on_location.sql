-- Full outer match of cleaned samples and species records on exact coordinates, NULL matching NULL.
SELECT coalesce(s.latitude, p.latitude) AS latitude, coalesce(s.longitude, p.longitude) AS longitude,
       s.sample_id, p.record_id, p.species_count
FROM clean_samples s
FULL OUTER JOIN clean_species p
  ON s.latitude IS NOT DISTINCT FROM p.latitude AND s.longitude IS NOT DISTINCT FROM p.longitude
