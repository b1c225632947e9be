SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY max_discharge_ls DESC NULLS LAST, dam_name NULLS LAST)::INTEGER
        AS dam_rank,
    * EXCLUDE (country)
FROM (${group_max_avg})
QUALIFY dam_rank <= 5
