WITH shapes (layer, shape) AS (
    SELECT 'barriers', shape FROM barriers
    UNION ALL SELECT 'reservoirs', shape FROM reservoirs
    UNION ALL SELECT 'reaches', shape FROM reaches
    UNION ALL SELECT 'river_network', shape FROM river_network
    UNION ALL SELECT 'basins', shape FROM basins
),
types (code, name) AS (
    VALUES (1, 'POINT'), (2, 'LINESTRING'), (3, 'POLYGON'), (4, 'MULTIPOINT'), (5, 'MULTILINESTRING'),
        (6, 'MULTIPOLYGON')
),
counts AS (
    SELECT layer, name, count(*) AS features
    FROM shapes
    LEFT JOIN types ON left(hex(shape), 10) IN ('010' || code || '000000', '000000000' || code)
    GROUP BY ALL
),
layers AS (SELECT table_name AS layer, count(*) - 1 AS fields FROM (${../quality/layer_columns}) GROUP BY ALL)
SELECT
    layer,
    first(name ORDER BY features DESC, name) FILTER (name IS NOT NULL) AS geometry_type,
    coalesce(sum(features), 0)::BIGINT AS feature_count,
    any_value(fields)::INTEGER AS field_count,
    'EPSG:4326' AS crs
FROM layers
LEFT JOIN counts USING (layer)
GROUP BY layer
