SELECT hybas_id, variable, if(isnan(value), NULL, value) AS value
FROM (SELECT hybas_id, COLUMNS(* EXCLUDE (hybas_id, next_down, pfaf_id, shape))::DOUBLE FROM basins)
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (hybas_id))))
