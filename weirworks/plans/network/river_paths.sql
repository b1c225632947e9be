-- Every reach (origin) with each reach on its way downstream, itself included, until the path ends or repeats.
WITH RECURSIVE links AS MATERIALIZED (${river_links}),
paths AS (
    SELECT node AS origin, 0 AS step, [node] AS seen, * FROM links
    UNION ALL
    SELECT origin, step + 1, list_append(seen, links.node), links.*
    FROM paths
    JOIN links ON paths.target = links.node
    WHERE NOT list_contains(seen, links.node)
)
SELECT * EXCLUDE (seen) FROM paths
