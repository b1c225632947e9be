WITH spellings AS (
    SELECT country, count(*) AS row_count,
        regexp_replace(lower(strip_accents(nullif(trim(country, ' '), '-99'))), '[^\p{L}\p{Nd}]', '', 'g') AS folded,
        -- The only alias that the tables at hand use.
        if(folded = 'turkiye', 'turkey', folded) AS key
    FROM (
        SELECT country FROM barriers
        UNION ALL SELECT country FROM register_rows
        UNION ALL SELECT country FROM planned_dams
    )
    GROUP BY country
)
SELECT
    country,
    if(key <> '', trim(first(country) OVER (PARTITION BY key ORDER BY row_count DESC, country), ' '), NULL)
        AS standard_country,
    row_count
FROM spellings
