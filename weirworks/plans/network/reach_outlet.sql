SELECT
    origin AS hyriv_id,
    max(node) FILTER (target IS NULL) AS outlet_id,
    (max(step) FILTER (target IS NULL))::BIGINT AS links,
    CASE WHEN bool_or(target IS NULL) THEN sum(km) END AS distance_km
FROM (${river_paths})
GROUP BY origin
