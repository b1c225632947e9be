SELECT row_number() OVER (ORDER BY objectid) - 1 AS row_index, objectid, reach_id AS hyriv_id FROM reaches
