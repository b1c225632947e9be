SELECT dam_name, dams.country, max(dis_avg_ls) AS max_discharge_ls,
    avg(if(isnan(csi), NULL, csi)) AS avg_connectivity_index
FROM (${../plans/changes/merge_barrier_edits}) AS dams
JOIN reaches ON hyriv_id = reach_id AND dams.country = 'Turkey'
GROUP BY ALL
ORDER BY max_discharge_ls DESC NULLS LAST, dam_name NULLS LAST
LIMIT 5
