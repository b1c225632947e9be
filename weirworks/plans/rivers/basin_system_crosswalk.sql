WITH last_rows AS (
    SELECT reach_id, bas_id FROM reaches
    WHERE reach_id != -99
    QUALIFY objectid = max(objectid) OVER (PARTITION BY reach_id)
), ties AS (
    SELECT hybas_l12 AS hybas_id, bas_id, count(*) AS reach_count
    FROM last_rows JOIN river_network ON hyriv_id = reach_id
    WHERE bas_id IS NOT NULL
    GROUP BY ALL
)
SELECT hybas_id, bas_id, coalesce(reach_count, 0) AS reach_count,
    row_number() OVER (PARTITION BY hybas_id ORDER BY reach_count DESC, bas_id) = 1 AS is_main
FROM basins LEFT JOIN ties USING (hybas_id)
