WITH RECURSIVE reached (origin, hybas_id) AS (
    SELECT hybas_id, hybas_id FROM basins
    UNION
    SELECT origin, next_down FROM reached JOIN basins USING (hybas_id) WHERE next_down <> 0
)
SELECT dam_id, basin_count, people_thousands
FROM barriers
LEFT JOIN (
    SELECT origin, count(*) AS basin_count,
        sum(if(pop_ct_ssu > 0 AND NOT isnan(pop_ct_ssu), pop_ct_ssu, 0)) AS people_thousands
    FROM reached
    JOIN basins USING (hybas_id)
    GROUP BY origin
) ON nullif(hybas_l12, -99) = origin
