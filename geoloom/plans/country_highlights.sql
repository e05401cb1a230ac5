-- The result of gazetteer.country_highlights, stated for DuckDB.
WITH entries AS (
    SELECT countrycode, geonameid, true AS is_town, concat(name, '.....', format('{:,}', population)) AS entry,
        rank() OVER (PARTITION BY countrycode ORDER BY population DESC NULLS FIRST) AS place
    FROM gazetteer WHERE featurecode LIKE 'PPL%'
    UNION ALL
    SELECT countrycode, geonameid, false, concat(name, '.....', format('{:,}', coalesce(elevation, dem)), 'm'),
        rank() OVER (PARTITION BY countrycode ORDER BY dem DESC NULLS FIRST)
    FROM gazetteer WHERE featurecode = 'MT'
)
SELECT countrycode,
    string_agg(entry, ';' ORDER BY place, geonameid) FILTER (is_town AND place <= 5) AS pop_ranks,
    string_agg(entry, ';' ORDER BY place, geonameid) FILTER (NOT is_town AND place <= 3) AS mt_ranks
FROM entries GROUP BY countrycode
