WITH entered AS (
    SELECT *, sum(km) OVER (PARTITION BY origin ORDER BY step) AS distance_km FROM (${river_paths}) WHERE step > 0
),
next_dams AS (
    SELECT * FROM entered
    WHERE first_dam_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY step) = 1
)
SELECT dam_id, first_dam_id AS next_dam_id, step::BIGINT AS links, distance_km
FROM barriers
LEFT JOIN next_dams ON hyriv_id = origin
WHERE nullif(hyriv_id, -99) IN (SELECT hyriv_id FROM river_network)
