SELECT bas_id AS basin_id FROM reaches INTERSECT SELECT hybas_id FROM basins
