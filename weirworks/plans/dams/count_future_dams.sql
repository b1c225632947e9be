SELECT count(*) AS future_dams FROM barriers WHERE year_dam > 2021
