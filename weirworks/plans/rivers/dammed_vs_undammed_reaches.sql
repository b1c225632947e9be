SELECT country, dams > 0 AS is_dammed, count(*) AS reach_count, sum(km) AS river_km,
    sum(score * km) / nullif(sum(km) FILTER (score IS NOT NULL), 0) AS avg_csi
FROM (${current_reaches})
GROUP BY ALL
