-- Cleaned species records in DuckDB: the reference statement for clean_species.
WITH parsed AS (
    SELECT record_id, latitude, longitude,
        try_cast(regexp_replace(
            CASE WHEN species_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
            ELSE species_count END,
            '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) AS d
    FROM species_richness
)
SELECT record_id, latitude, longitude,
    CASE WHEN d = floor(d) AND d BETWEEN -2147483648 AND 2147483647 THEN CAST(d AS INTEGER) END AS species_count
FROM parsed
