-- The result of street_tags.landuse_counts, stated for DuckDB.
SELECT extract_name, landuse, count(*) AS n_polygons
FROM map_features WHERE layer = 'polygons' AND landuse IS NOT NULL GROUP BY extract_name, landuse
