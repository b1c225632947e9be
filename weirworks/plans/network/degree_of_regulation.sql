WITH paths AS MATERIALIZED (${river_paths})
SELECT hyriv_id, upstream_dams, upstream_storage_mcm,
    CASE WHEN isfinite(dis_m3_pyr) AND dis_m3_pyr > 0 THEN 100 * upstream_storage_mcm / (dis_m3_pyr * 31.536) END
        AS regulation_pct
FROM river_network
LEFT JOIN (
    SELECT node, count(dam_id) AS upstream_dams, sum(greatest(cap_mcm, 0)) AS upstream_storage_mcm
    FROM paths
    LEFT JOIN (${../tidy/sentinel_to_null}) AS dams ON dams.hyriv_id = origin
    WHERE node NOT IN (SELECT origin FROM paths WHERE target = origin)
    GROUP BY node
) ON hyriv_id = node
