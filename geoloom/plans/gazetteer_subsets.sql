-- The result of gazetteer.gazetteer_subsets, stated for DuckDB.
SELECT split_by, geonameid, subset, row_number() OVER (PARTITION BY split_by, subset ORDER BY geonameid) AS new_fid, name
FROM (UNPIVOT gazetteer ON countrycode, featureclass INTO NAME split_by VALUE subset)
