SELECT
    dam_id, dam_name, country, cap_mcm,
    coalesce(reach_rows, 0) AS reach_rows,
    if(isnan(avg_csi), NULL, avg_csi) AS avg_csi,
    if(isnan(dis_m3_pyr), NULL, dis_m3_pyr) AS dis_m3_pyr,
    ele_mt_cav,
    if(isnan(sub_area), NULL, sub_area) AS sub_area,
    if(isnan(pop_ct_ssu), NULL, pop_ct_ssu) AS pop_ct_ssu,
    EXISTS (SELECT 1 FROM reservoirs WHERE reservoirs.dam_id = dams.dam_id) AS has_reservoir
FROM (${../tidy/sentinel_to_null}) AS dams
LEFT JOIN (
    SELECT reach_id, count(*) AS reach_rows, avg(if(isnan(csi), NULL, csi)) AS avg_csi FROM reaches GROUP BY ALL
) ON dams.hyriv_id = reach_id
LEFT JOIN river_network ON dams.hyriv_id = river_network.hyriv_id
LEFT JOIN basins ON dams.hybas_l12 = hybas_id
