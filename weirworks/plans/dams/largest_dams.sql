SELECT * EXCLUDE (dam_id) FROM (${filter_not_null})
ORDER BY cap_mcm DESC, dam_name NULLS LAST, country NULLS LAST
LIMIT 10
