SELECT dam_id, dam_name, country, dis_avg_ls FROM (${../tidy/sentinel_to_null})
ORDER BY dis_avg_ls DESC NULLS LAST, dam_id
LIMIT 10
