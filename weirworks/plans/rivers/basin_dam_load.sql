SELECT
    hybas_id,
    (SELECT count(*) FROM barriers WHERE nullif(hybas_l12, -99) = hybas_id) AS dams,
    (
        SELECT coalesce(sum(cap_mcm), 0) FROM barriers
        WHERE nullif(hybas_l12, -99) = hybas_id AND cap_mcm > 0 AND NOT isnan(cap_mcm)
    ) AS storage_mcm,
    river_km,
    100 * (SELECT count(*) FROM barriers WHERE nullif(hybas_l12, -99) = hybas_id) / nullif(river_km, 0)
        AS dams_per_100_km
FROM (
    SELECT hybas_id, sum(if(length_km > 0 AND NOT isnan(length_km), length_km, 0)) AS river_km
    FROM basins
    LEFT JOIN river_network ON nullif(hybas_l12, -99) = hybas_id
    GROUP BY ALL
)
