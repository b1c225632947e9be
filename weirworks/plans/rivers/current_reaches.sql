SELECT
    reach_id, bas_id, country,
    if(length_km > 0 AND NOT isnan(length_km), length_km, 0) AS km,
    if(volume_tcm > 0 AND NOT isnan(volume_tcm), volume_tcm, 0) AS volume,
    CASE WHEN isfinite(csi) THEN csi END AS score,
    (SELECT count(*) FROM barriers WHERE hyriv_id = reach_id) AS dams
FROM reaches
WHERE reach_id <> -99
QUALIFY row_number() OVER (PARTITION BY reach_id ORDER BY objectid DESC) = 1
