-- Every non-empty record of every file as a list of unquoted fields. Record 0 is the header.
WITH files AS (
    SELECT file_id, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')
        ),
        lambda line: line <> ''
    ) AS records
    FROM planned_files
)
SELECT file_id, record_no::INTEGER AS record_no, list_transform(
    regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS fields
FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no FROM files)
