SELECT
    reach_id AS hyriv_id,
    count(*) AS copies,
    count(DISTINCT csi) FILTER (NOT isnan(csi)) AS distinct_scores,
    min(csi) FILTER (NOT isnan(csi)) AS min_csi,
    max(csi) FILTER (NOT isnan(csi)) AS max_csi,
    (SELECT count(*) FROM barriers WHERE nullif(barriers.hyriv_id, -99) = reach_id) AS dams
FROM reaches
WHERE reach_id IS NOT NULL
GROUP BY reach_id
HAVING count(*) > 1
