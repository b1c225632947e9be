SELECT reach.hyriv_id AS node, below.hyriv_id AS target,
    if(reach.length_km > 0 AND NOT isnan(reach.length_km), reach.length_km, 0) AS km,
    if(reach.catch_skm > 0 AND NOT isnan(reach.catch_skm), reach.catch_skm, 0) AS skm,
    (SELECT min(dam_id) FROM barriers WHERE nullif(barriers.hyriv_id, -99) = reach.hyriv_id) AS first_dam_id
FROM river_network AS reach
LEFT JOIN river_network AS below ON nullif(reach.next_down, 0) = below.hyriv_id
