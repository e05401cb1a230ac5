-- The result of species.preferred_vernacular, stated for DuckDB.
SELECT DISTINCT ON (taxonid) taxonid, vernacularname
FROM vernacular_names WHERE lang = 'en' ORDER BY vernacularname NULLS LAST
