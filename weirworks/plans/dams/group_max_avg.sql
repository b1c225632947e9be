SELECT dam_name, country, max(dis_avg_ls) AS max_discharge_ls, avg(csi) AS avg_connectivity_index
FROM (${join_inner})
GROUP BY ALL
