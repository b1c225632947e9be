SELECT reach_id AS hyriv_id, avg(csi) AS avg_csi FROM reaches WHERE isfinite(csi) GROUP BY ALL
