SELECT dam_id, dam_name, country, cap_mcm FROM (${../tidy/sentinel_to_null}) WHERE cap_mcm IS NOT NULL
