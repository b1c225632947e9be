SELECT DISTINCT
    edit_id, dam_id, edit_kind, edited_at,
    nullif(dam_name, '-99') AS dam_name,
    nullif(country, '-99') AS country,
    nullif(hyriv_id, -99) AS hyriv_id,
    nullif(year_dam, -99) AS year_dam,
    if(isnan(cap_mcm), NULL, nullif(cap_mcm, -99)) AS cap_mcm,
    nullif(dis_avg_ls, -99) AS dis_avg_ls
FROM barrier_edits
WHERE dam_id IS NOT NULL AND edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete')
