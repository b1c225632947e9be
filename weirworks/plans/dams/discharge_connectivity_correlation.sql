WITH ranked AS (
    SELECT country, dis_avg_ls AS x, csi AS y,
        rank() OVER (PARTITION BY country ORDER BY x) + count(*) OVER (PARTITION BY country, x) / 2 AS x_rank,
        rank() OVER (PARTITION BY country ORDER BY y) + count(*) OVER (PARTITION BY country, y) / 2 AS y_rank
    FROM (${join_inner})
    WHERE dis_avg_ls IS NOT NULL AND isfinite(csi)
)
SELECT
    country,
    count(*) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x_rank, y_rank), 6) END AS spearman
FROM ranked
GROUP BY country
