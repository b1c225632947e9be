SELECT
    basin_level::INTEGER AS basin_level,
    left(pfaf_id, basin_level) AS pfaf_code,
    count(*) AS basin_count,
    sum(if(sub_area > 0 AND NOT isnan(sub_area), sub_area, 0)) AS area_skm,
    sum(if(pop_ct_ssu > 0 AND NOT isnan(pop_ct_ssu), pop_ct_ssu, 0)) AS people_thousands,
    sum(dams)::BIGINT AS dams,
    sum(storage_mcm) AS storage_mcm
FROM (SELECT *, unnest(range(1, 13)) AS basin_level FROM basins)
JOIN (${basin_dam_load}) USING (hybas_id)
WHERE regexp_full_match(pfaf_id, '[0-9]{12}')
GROUP BY ALL
