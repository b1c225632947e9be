SELECT
    country,
    stage,
    count(*) AS planned,
    count(DISTINCT file_id) AS file_count,
    sum(try_cast(regexp_extract(replace(capacity_text, ',', ''), '-?([0-9]+(\.[0-9]+)?|\.[0-9]+)') AS DOUBLE))
        AS planned_mw,
    max(received_at) AS last_received_at
FROM (${../plans/deliveries/scan_csv})
JOIN planned_files USING (file_id)
GROUP BY ALL
