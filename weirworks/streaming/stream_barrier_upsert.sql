WITH states AS (
    SELECT dam_id, edits, edit_id AS last_edit_id, edit_kind = 'delete' AS is_deleted,
        CASE WHEN NOT is_deleted THEN dam_name END AS dam_name,
        CASE WHEN NOT is_deleted THEN hyriv_id END AS hyriv_id,
        CASE WHEN NOT is_deleted THEN cap_mcm END AS cap_mcm
    FROM (${../plans/changes/latest_edits})
)
SELECT states.*, avg_csi FROM states LEFT JOIN (${../plans/dams/mean_scores}) USING (hyriv_id)
