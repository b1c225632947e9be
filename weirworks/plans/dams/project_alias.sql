SELECT 'gdw' AS table_name, dam_id, dam_name, country, dis_avg_ls AS discharge_ls, cap_mcm AS storage_mcm
FROM (${../tidy/sentinel_to_null})
