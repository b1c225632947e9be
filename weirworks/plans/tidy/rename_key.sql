SELECT * RENAME (reach_id AS hyriv_id) FROM reaches
