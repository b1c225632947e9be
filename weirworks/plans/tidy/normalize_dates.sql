WITH reordered AS (
    SELECT row_id, last_update,
        regexp_replace(trim(last_update, ' '), '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\2-\1') AS iso
    FROM register_rows
)
SELECT row_id, last_update AS raw_text,
    CASE WHEN regexp_full_match(iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND iso >= '0001' THEN try_cast(iso AS DATE) END
        AS last_update
FROM reordered
