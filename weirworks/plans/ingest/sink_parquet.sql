${../tidy/sentinel_to_null}
