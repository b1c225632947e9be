WITH children (child_key, parent_key, id, is_found) AS (
    SELECT 'barriers.hyriv_id', 'reaches.reach_id', nullif(hyriv_id, -99),
        hyriv_id IN (SELECT reach_id FROM reaches) FROM barriers
    UNION ALL
    SELECT 'barriers.hyriv_id', 'river_network.hyriv_id', nullif(hyriv_id, -99),
        hyriv_id IN (SELECT hyriv_id FROM river_network) FROM barriers
    UNION ALL
    SELECT 'barriers.hybas_l12', 'basins.hybas_id', nullif(hybas_l12, -99),
        hybas_l12 IN (SELECT hybas_id FROM basins) FROM barriers
    UNION ALL
    SELECT 'reservoirs.dam_id', 'barriers.dam_id', nullif(dam_id, -99),
        dam_id IN (SELECT dam_id FROM barriers) FROM reservoirs
    UNION ALL
    SELECT 'reaches.reach_id', 'river_network.hyriv_id', reach_id,
        reach_id IN (SELECT hyriv_id FROM river_network) FROM reaches
    UNION ALL
    SELECT 'reaches.bas_id', 'basins.hybas_id', bas_id, bas_id IN (SELECT hybas_id FROM basins) FROM reaches
),
relationships (child_key, parent_key) AS (
    VALUES ('barriers.hyriv_id', 'reaches.reach_id'), ('barriers.hyriv_id', 'river_network.hyriv_id'),
        ('barriers.hybas_l12', 'basins.hybas_id'), ('reservoirs.dam_id', 'barriers.dam_id'),
        ('reaches.reach_id', 'river_network.hyriv_id'), ('reaches.bas_id', 'basins.hybas_id')
)
SELECT
    child_key,
    parent_key,
    count(id) FILTER (is_found) AS matched_rows,
    count(id) FILTER (is_found IS NOT TRUE) AS orphan_rows,
    count(children.child_key) - count(id) AS null_key_rows
FROM relationships
LEFT JOIN children USING (child_key, parent_key)
GROUP BY ALL
