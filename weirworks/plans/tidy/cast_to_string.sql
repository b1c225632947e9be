SELECT row_id, dam_name, start_year::VARCHAR AS start_year FROM planned_dams
