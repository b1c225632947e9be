SELECT objectid, bas_id, csi, rank() OVER by_score AS csi_rank, cume_dist() OVER by_score AS share_at_or_below
FROM reaches
WHERE bas_id IS NOT NULL AND isfinite(csi)
WINDOW by_score AS (PARTITION BY bas_id ORDER BY csi)
