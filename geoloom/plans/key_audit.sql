-- The result of maintenance.key_audit, stated for DuckDB.
WITH candidates(table_name, key_scope, key_value) AS (
    SELECT 'occurrences', 'all', gbifid::varchar FROM occurrences
    UNION ALL SELECT 'map_features', layer, osm_id::varchar FROM map_features
    UNION ALL SELECT 'admin_areas', layer, geoid FROM admin_areas
)
SELECT table_name, key_scope, key_value, if(key_value IS NULL, 'null', 'repeated') AS problem, count(*) AS n_rows
FROM candidates GROUP BY table_name, key_scope, key_value HAVING key_value IS NULL OR count(*) > 1
