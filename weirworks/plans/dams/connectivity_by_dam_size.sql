SELECT
    CASE WHEN cap_mcm IS NULL OR cap_mcm < 0 THEN 'unknown' WHEN cap_mcm < 1 THEN 'small'
        WHEN cap_mcm < 10 THEN 'medium' WHEN cap_mcm < 100 THEN 'large' ELSE 'very_large' END AS size_class,
    main_use,
    count(*) AS dams,
    count(scores.avg_csi) AS scored_dams,
    avg(scores.avg_csi) AS avg_csi,
    median(scores.avg_csi) AS median_csi
FROM (${../tidy/sentinel_to_null})
LEFT JOIN (${mean_scores}) AS scores USING (hyriv_id)
GROUP BY ALL
