WITH dams AS (${../tidy/sentinel_to_null})
SELECT dam_id, 'missing_reach' AS rule_name FROM dams WHERE hyriv_id IS NULL
UNION ALL
SELECT dam_id, 'unknown_reach' FROM dams ANTI JOIN reaches ON hyriv_id = reach_id WHERE hyriv_id IS NOT NULL
UNION ALL
SELECT dam_id, 'unknown_basin' FROM dams ANTI JOIN basins ON hybas_l12 = hybas_id WHERE hybas_l12 IS NOT NULL
UNION ALL
SELECT dam_id, 'negative_measure' FROM dams WHERE dam_hgt_m < 0 OR cap_mcm < 0 OR dis_avg_ls < 0 OR power_mw < 0
UNION ALL
SELECT dam_id, 'implausible_year' FROM dams WHERE year_dam < 1 OR year_dam > 2100
