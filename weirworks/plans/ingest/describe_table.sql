SELECT loaded.table_name, column_no, replace(column_name, 'reach_id', 'hyriv_id') AS column_name, data_type,
    true AS is_nullable
FROM (${layer_tables}) AS loaded
JOIN (${../quality/layer_columns}) AS source ON source.table_name = layer
