SELECT dam_id, objectid, dam_name, dams.country, hyriv_id, dis_avg_ls, river_name, if(isnan(csi), NULL, csi) AS csi
FROM (${../tidy/sentinel_to_null}) AS dams
JOIN reaches ON hyriv_id = reach_id
