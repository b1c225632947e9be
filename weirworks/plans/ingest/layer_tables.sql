SELECT *
FROM (VALUES ('barriers', 'gdw'), ('basins', 'basinatlas'), ('river_network', 'riveratlas'), ('reaches', 'ffr'))
    AS layer_tables (layer, table_name)
