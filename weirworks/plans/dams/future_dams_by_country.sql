WITH future (source, country, capacity_mw) AS (
    SELECT 'planned', country, if(isnan(capacity_mw), NULL, capacity_mw) FROM planned_dams
    UNION ALL
    SELECT 'mapped', country, NULL FROM barriers WHERE year_dam > 2021
    UNION ALL
    SELECT 'register', country, NULL FROM register_rows WHERE lower(trim(dam_status, ' ')) = 'under construction'
)
SELECT
    nullif(nullif(lower(trim(country, ' ')), ''), '-99') AS country_key,
    count(*) FILTER (source = 'mapped') AS future_barriers,
    count(*) FILTER (source = 'register') AS under_construction,
    count(*) FILTER (source = 'planned') AS planned,
    sum(capacity_mw) AS planned_mw
FROM future
GROUP BY ALL
