WITH cells AS (
    SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(text AS DOUBLE) END AS number
    FROM (${csv_cells})
    WHERE record_no IS NOT NULL
)
SELECT
    file_id,
    record_no,
    max(text) FILTER (column_name = 'dam_name') AS dam_name,
    max(text) FILTER (column_name = 'country') AS country,
    max(text) FILTER (column_name = 'capacity_(mw)') AS capacity_text,
    max(number) FILTER (column_name = 'lon' AND isfinite(number)) AS lon,
    max(number) FILTER (column_name = 'lat' AND isfinite(number)) AS lat,
    max(text) FILTER (column_name = 'stage') AS stage,
    max(try_cast(number AS INTEGER)) FILTER (column_name = 'start_year' AND number = floor(number)) AS start_year,
    max(text) FILTER (column_name = 'remarks') AS remarks
FROM cells
GROUP BY ALL
