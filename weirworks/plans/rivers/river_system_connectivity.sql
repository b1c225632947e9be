SELECT
    bas_id,
    count(*) AS reach_count,
    sum(km) AS river_km,
    coalesce(sum(km) FILTER (score >= 95), 0) AS free_flowing_km,
    sum(score * volume) / nullif(sum(volume) FILTER (score IS NOT NULL), 0) AS avg_csi,
    sum(dams)::BIGINT AS dams
FROM (${current_reaches})
GROUP BY ALL
