SELECT table_name, ordinal_position::INTEGER AS column_no, column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary'
        ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('barriers', 'reservoirs', 'reaches', 'river_network', 'basins')
