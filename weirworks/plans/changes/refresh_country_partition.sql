SELECT dam_id, dam_name, nullif(country, '') AS country, cap_mcm,
    CASE WHEN country = 'Turkey' THEN 2 ELSE 1 END AS load_no
FROM (${../tidy/sentinel_to_null})
