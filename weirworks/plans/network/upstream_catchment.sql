WITH paths AS MATERIALIZED (${river_paths})
SELECT hyriv_id, upstream.* EXCLUDE (node)
FROM river_network
LEFT JOIN (
    SELECT paths.node, count(*) AS upstream_reaches, sum(source.skm) AS upstream_skm, sum(source.km) AS upstream_km
    FROM paths
    JOIN (${river_links}) AS source ON source.node = origin
    WHERE paths.node NOT IN (SELECT origin FROM paths WHERE target = origin)
    GROUP BY paths.node
) AS upstream ON hyriv_id = node
