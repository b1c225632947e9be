WITH events AS (
    SELECT dam_id, edit_id, edit_kind, edited_at, dam_name, country, cap_mcm FROM (${valid_edits})
    UNION ALL
    SELECT dam_id, NULL, 'original', NULL, dam_name, country, cap_mcm FROM (${../tidy/sentinel_to_null})
),
periods AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY dam_id ORDER BY edited_at NULLS FIRST, edit_id) AS valid_to FROM events
)
SELECT dam_id, row_number() OVER (PARTITION BY dam_id ORDER BY edited_at NULLS FIRST, edit_id) AS version_no,
    edit_id, edited_at AS valid_from, valid_to, dam_name, country, cap_mcm
FROM periods
WHERE edit_kind <> 'delete'
