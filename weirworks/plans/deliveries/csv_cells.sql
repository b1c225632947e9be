-- One row per accepted record and header field. The columns of a file without records get one row each.
WITH headers AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS width
    FROM (${clean_names})
    QUALIFY NOT bool_or(collides) OVER (PARTITION BY file_id)
)
SELECT headers.file_id, record_no, clean_name AS column_name, nullif(fields[column_no], '') AS text
FROM headers
LEFT JOIN (${csv_records}) AS records ON headers.file_id = records.file_id AND record_no > 0 AND len(fields) <= width
