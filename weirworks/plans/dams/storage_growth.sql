WITH yearly AS (
    SELECT country, year_dam, count(*) AS dams_built, sum(greatest(cap_mcm, 0)) AS storage_added_mcm
    FROM (${../tidy/sentinel_to_null})
    WHERE year_dam >= 1900
    GROUP BY ALL
)
SELECT *, (sum(dams_built) OVER to_date)::BIGINT AS dams_to_date,
    sum(storage_added_mcm) OVER to_date AS storage_to_date_mcm
FROM yearly
WINDOW to_date AS (PARTITION BY country ORDER BY year_dam)
