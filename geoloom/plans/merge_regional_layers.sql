-- The result of street_map.merge_regional_layers, stated for DuckDB.
SELECT fid AS source_fid, layer, extract_name, osm_id, name,
    row_number() OVER (PARTITION BY layer ORDER BY extract_name, fid) AS new_fid
FROM map_features
