SELECT
    make_timestamp(epoch_us(edited_at))::DATE AS edit_day,
    edit_kind,
    count(DISTINCT edit_id) AS edits,
    count(*) - count(DISTINCT edit_id) AS repeats,
    count(DISTINCT dam_id) AS dams,
    count(DISTINCT edit_id) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 86400000000) AS late_edits
FROM barrier_edits
WHERE edited_at IS NOT NULL
GROUP BY ALL
