SELECT * REPLACE (
    if(isnan(sub_area), NULL, sub_area) AS sub_area,
    if(isnan(pop_ct_ssu), NULL, pop_ct_ssu) AS pop_ct_ssu
)
FROM basins
