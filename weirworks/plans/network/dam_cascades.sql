WITH RECURSIVE dams AS MATERIALIZED (
    SELECT *, min(dam_id) OVER (PARTITION BY hyriv_id) AS first_on_reach
    FROM (${next_dam_downstream})
    JOIN (${../tidy/sentinel_to_null}) USING (dam_id)
),
ties (a, b) AS (
    SELECT dam_id, first_on_reach FROM dams
    UNION
    SELECT dam_id, next_dam_id FROM dams WHERE round(distance_km, 3) <= 5
),
connected (dam_id, other) AS (
    SELECT dam_id, dam_id FROM dams
    UNION
    SELECT dam_id, b FROM connected JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON other = a
),
members AS (
    SELECT * FROM dams JOIN (SELECT dam_id, min(other) AS cascade_id FROM connected GROUP BY ALL) USING (dam_id)
),
scores AS (
    SELECT cascade_id, avg(csi) AS avg_csi
    FROM (SELECT DISTINCT cascade_id, hyriv_id FROM members)
    JOIN reaches ON hyriv_id = reach_id AND isfinite(csi)
    GROUP BY ALL
)
SELECT cascade_id, count(*) AS dams, count(DISTINCT hyriv_id) AS dammed_reaches,
    sum(greatest(cap_mcm, 0)) AS storage_mcm, any_value(avg_csi) AS avg_csi
FROM members
LEFT JOIN scores USING (cascade_id)
GROUP BY cascade_id
