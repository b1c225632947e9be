SELECT dam_id, dam_name, country, dis_avg_ls FROM (${../tidy/sentinel_to_null}) WHERE country = 'Turkey'
