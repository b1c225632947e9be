SELECT *, count(*) OVER (PARTITION BY dam_id) AS edits
FROM (${valid_edits})
QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY edited_at DESC, edit_id DESC) = 1
