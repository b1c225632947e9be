SELECT table_name FROM (${layer_tables})
UNION ALL SELECT 'fhred'
