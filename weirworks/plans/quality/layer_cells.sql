-- Every cell of the five layers as text, and as a number if its column is numeric.
-- The columns of an empty layer get one row each, in which is_cell is null.
WITH cells AS (
    SELECT 'barriers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM barriers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reservoirs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM reservoirs)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reaches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM reaches)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'river_network', * FROM (SELECT COLUMNS(*)::VARCHAR FROM river_network)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'basins', * FROM (SELECT COLUMNS(*)::VARCHAR FROM basins)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, is_cell, text,
    CASE WHEN data_type IN ('bigint', 'int', 'double') THEN text::DOUBLE END AS number
FROM (${layer_columns})
LEFT JOIN (SELECT *, true AS is_cell FROM cells) USING (table_name, column_name)
