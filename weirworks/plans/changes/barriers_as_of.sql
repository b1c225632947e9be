WITH latest AS (
    SELECT * FROM (${valid_edits})
    WHERE epoch_us(edited_at) <= epoch_us(TIMESTAMP '2025-01-01')
    QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT dam_id, dam_name, country, hyriv_id, year_dam, cap_mcm, dis_avg_ls, edit_id AS last_edit_id
FROM latest
WHERE edit_kind = 'upsert'
UNION ALL
SELECT dam_id, dam_name, country, hyriv_id, year_dam, cap_mcm, dis_avg_ls, NULL
FROM (${../tidy/sentinel_to_null}) ANTI JOIN latest USING (dam_id)
