WITH cells AS (
    SELECT *, text IS NOT NULL AND NOT coalesce(
        isnan(number) OR (table_name = 'barriers' AND column_name <> 'dam_id' AND (text = '-99' OR number = -99)), false
    ) AS is_filled
    FROM (${layer_cells})
    WHERE table_name <> 'reservoirs' AND column_name <> 'shape'
)
SELECT
    table_name,
    column_name,
    count(is_cell) AS row_count,
    count(is_cell) FILTER (NOT is_filled) AS null_count,
    count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END) FILTER (is_filled) AS distinct_count,
    min(number) FILTER (is_filled) AS min_value,
    max(number) FILTER (is_filled) AS max_value
FROM cells
GROUP BY ALL
