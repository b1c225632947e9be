-- A network is known by its outlet or loop, and a fragment by the first dammed reach downstream or else its network.
WITH paths AS MATERIALIZED (${river_paths}),
standing AS (
    SELECT node, as_of_year, any_value(km) AS km, count(dam_id) FILTER (coalesce(year_dam, -99) <= as_of_year) AS dams
    FROM (SELECT node, km, unnest([1900, 1950, 1975, 2000, 2021]) AS as_of_year FROM (${river_links}))
    LEFT JOIN barriers ON nullif(hyriv_id, -99) = node
    GROUP BY ALL
),
networks AS (
    SELECT origin, min(node) AS network FROM paths
    WHERE target IS NULL OR node IN (SELECT origin FROM paths WHERE target = origin)
    GROUP BY origin
),
placed AS (
    SELECT origin, as_of_year, arg_min(node, step) FILTER (dams > 0) AS fragment,
        arg_min(standing.km, step) AS km, arg_min(dams, step) AS dams
    FROM paths
    JOIN standing USING (node)
    GROUP BY ALL
),
fragments AS (
    SELECT network, as_of_year, min(origin) AS lowest, sum(km) AS km, sum(dams) AS dams
    FROM placed
    JOIN networks USING (origin)
    GROUP BY network, as_of_year, fragment
)
SELECT min(lowest) AS network_id, as_of_year, sum(dams)::BIGINT AS dams, count(*) AS fragments,
    100 * sum(km * km) / nullif(sum(km) * sum(km), 0) AS connectivity_pct
FROM fragments
GROUP BY network, as_of_year
