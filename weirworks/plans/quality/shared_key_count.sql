SELECT count(*) AS shared_ids FROM (${intersect_keys})
