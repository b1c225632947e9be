WITH per_file AS (
    SELECT column_name, count(text) AS filled, CASE
        WHEN count(text) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS data_type
    FROM (${csv_cells})
    GROUP BY file_id, column_name
)
SELECT column_name, data_type, count(*) AS file_count, sum(filled)::BIGINT AS filled_fields FROM per_file GROUP BY ALL
