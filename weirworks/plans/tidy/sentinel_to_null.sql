SELECT
    dam_id,
    nullif(dam_name, '-99') AS dam_name,
    nullif(country, '-99') AS country,
    nullif(river, '-99') AS river,
    nullif(hyriv_id, -99) AS hyriv_id,
    nullif(hybas_l12, -99) AS hybas_l12,
    nullif(year_dam, -99) AS year_dam,
    if(isnan(dam_hgt_m), NULL, nullif(dam_hgt_m, -99)) AS dam_hgt_m,
    if(isnan(cap_mcm), NULL, nullif(cap_mcm, -99)) AS cap_mcm,
    nullif(dis_avg_ls, -99) AS dis_avg_ls,
    if(isnan(power_mw), NULL, nullif(power_mw, -99)) AS power_mw,
    nullif(main_use, '-99') AS main_use,
    nullif(orig_src, '-99') AS orig_src,
    nullif(comments, '-99') AS comments,
    shape
FROM barriers
