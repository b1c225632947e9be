SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides
FROM (
    SELECT *, replace(lower(raw_name), ' ', '_') AS clean_name
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS raw_name
        FROM (${csv_records})
        WHERE record_no = 0
    )
)
