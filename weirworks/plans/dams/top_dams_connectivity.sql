SELECT dam_name, country, max_discharge_ls, avg_connectivity_index
FROM (${top_dams_per_country})
WHERE country = 'Turkey'
