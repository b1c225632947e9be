SELECT dams AS dams_in_cascade, count(*) AS cascades, avg(storage_mcm) AS avg_storage_mcm, avg(avg_csi) AS avg_csi
FROM (${dam_cascades})
GROUP BY dams
