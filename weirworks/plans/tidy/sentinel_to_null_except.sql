WITH cells AS (${../quality/layer_cells}),
marked AS (
    SELECT *, coalesce(text = '-99' OR number = -99, false) AS is_sentinel,
        column_name IN ('ele_mt_cav', 'ele_mt_sav') AS is_kept
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_sentinel AND NOT is_kept) AS replaced,
    count(*) FILTER (is_sentinel AND is_kept) AS kept,
    count(is_cell) FILTER (text IS NULL OR (is_sentinel AND NOT is_kept)) AS null_count
FROM marked
GROUP BY ALL
