-- The result of maintenance.columns_to_rows, stated for DuckDB.
SELECT row_fid AS fid, attribute_name, row_name AS name, attribute_value
FROM (SELECT fid AS row_fid, name AS row_name, * EXCLUDE (wkb_geometry) REPLACE (fid::varchar AS fid) FROM admin_areas)
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (COLUMNS(* EXCLUDE (row_fid, row_name))))
