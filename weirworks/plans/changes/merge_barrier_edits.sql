WITH dams AS (${../tidy/sentinel_to_null}), latest AS (${latest_edits})
SELECT dam_id, e.dam_name, e.country, e.hyriv_id, e.year_dam, e.cap_mcm, e.dis_avg_ls, orig_src, edit_id AS last_edit_id
FROM latest AS e
LEFT JOIN dams USING (dam_id)
WHERE edit_kind = 'upsert'
UNION ALL
SELECT dam_id, dam_name, country, hyriv_id, year_dam, cap_mcm, dis_avg_ls, orig_src, NULL
FROM dams ANTI JOIN latest USING (dam_id)
