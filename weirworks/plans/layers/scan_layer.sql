SELECT 'barriers' AS layer, dam_id, dam_name AS feature_name, shape FROM barriers
UNION ALL
SELECT 'reservoirs', dam_id, res_name, shape FROM reservoirs
