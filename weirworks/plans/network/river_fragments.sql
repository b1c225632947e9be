-- A fragment is known by the first reach downstream that is dammed or has no link, or else by its loop.
WITH paths AS MATERIALIZED (${river_paths}),
placed AS (
    SELECT origin AS node, coalesce(
        arg_min(paths.node, step) FILTER (first_dam_id IS NOT NULL OR target IS NULL),
        min(paths.node) FILTER (paths.node IN (SELECT origin FROM paths WHERE target = origin))
    ) AS fragment
    FROM paths
    GROUP BY origin
)
SELECT min(node) AS fragment_id, count(*) AS reach_count, sum(km) AS river_km, min(first_dam_id) AS closing_dam_id
FROM placed
JOIN (${river_links}) USING (node)
GROUP BY fragment
