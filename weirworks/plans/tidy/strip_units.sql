SELECT
    row_id,
    try_cast(regexp_extract(replace(dam_height, ',', ''), '-?([0-9]+(\.[0-9]+)?|\.[0-9]+)') AS DOUBLE) + 0 AS height_m,
    try_cast(regexp_extract(replace(capacity, ',', ''), '-?([0-9]+(\.[0-9]+)?|\.[0-9]+)') AS DOUBLE) + 0 AS capacity_mcm
FROM register_rows
