-- The result of gazetteer.province_height_ranks, stated for DuckDB.
SELECT geonameid, countrycode, admin1, name, dem,
    rank() OVER (PARTITION BY countrycode, admin1 ORDER BY dem DESC NULLS FIRST) AS height_rank
FROM gazetteer
