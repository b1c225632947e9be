SELECT
    objectid, reach_id AS hyriv_id, bas_id, river_name, country,
    if(isnan(length_km), NULL, length_km) AS length_km,
    if(isnan(dis_av_cms), NULL, dis_av_cms) AS dis_av_cms,
    if(isnan(volume_tcm), NULL, volume_tcm) AS volume_tcm,
    if(isnan(csi), NULL, csi) AS csi,
    shape
FROM reaches
