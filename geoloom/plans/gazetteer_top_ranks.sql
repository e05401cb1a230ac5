-- The result of gazetteer.gazetteer_top_ranks, stated for DuckDB.
WITH towns AS (
    SELECT geonameid, rank() OVER (PARTITION BY countrycode ORDER BY population DESC NULLS FIRST)::int AS pop_rank
    FROM gazetteer WHERE featurecode LIKE 'PPL%'
), peaks AS (
    SELECT geonameid, rank() OVER (PARTITION BY countrycode ORDER BY dem DESC NULLS FIRST)::int AS mt_rank
    FROM gazetteer WHERE featurecode = 'MT'
)
SELECT geonameid, countrycode, pop_rank, mt_rank,
    coalesce(pop_rank <= 5 OR mt_rank <= 3 OR featurecode = 'PPLC', false) AS is_top
FROM gazetteer LEFT JOIN towns USING (geonameid) LEFT JOIN peaks USING (geonameid)
