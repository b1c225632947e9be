SELECT
    min(row_id) AS row_id,
    nullif(nullif(trim(dam_name, ' '), ''), '-99') AS dam_name,
    nullif(nullif(trim(country, ' '), ''), '-99') AS country,
    nullif(nullif(trim(river, ' '), ''), '-99') AS river,
    try_cast(regexp_extract(year_built, '^ *([0-9]{4})(\.0)? *$', 1) AS INTEGER) AS year_built,
    nullif(height_m, -99) AS height_m,
    nullif(capacity_mcm, -99) AS capacity_mcm,
    nullif(nullif(trim(dam_status, ' '), ''), '-99') AS dam_status,
    dates.last_update,
    count(*) AS copies
FROM register_rows
JOIN (${strip_units}) USING (row_id)
JOIN (${normalize_dates}) AS dates USING (row_id)
GROUP BY ALL
