SELECT dam_id, dam_name, country, year_dam FROM (${../tidy/sentinel_to_null}) WHERE year_dam >= 1900
