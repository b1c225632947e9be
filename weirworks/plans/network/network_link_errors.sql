SELECT hyriv_id, CASE WHEN next_down IS NULL THEN 'missing_link' ELSE 'unknown_link' END AS fault,
    NULL::BIGINT AS loop_id, NULL::BIGINT AS loop_size
FROM river_network
WHERE next_down IS NULL OR (next_down <> 0 AND next_down NOT IN (SELECT hyriv_id FROM river_network))
UNION ALL
SELECT origin, 'loop', min(node), count(*) FROM (${river_paths}) GROUP BY origin HAVING bool_or(target = origin)
