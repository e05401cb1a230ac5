-- The result of species.occurrence_import, stated for DuckDB.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY gbifid) - 1 AS n_set_aside,
        abs(decimallongitude) <= 180 AND abs(decimallatitude) <= 90 AS located
    FROM occurrences
    QUALIFY row_number() OVER (PARTITION BY gbifid ORDER BY lastinterpreted DESC NULLS LAST) = 1
), names AS (
    SELECT taxonid, string_agg(vernacularname, ';' ORDER BY vernacularname) AS vernacularname
    FROM vernacular_names GROUP BY taxonid
)
SELECT gbifid, n_set_aside, taxonkey, scientificname, eventdate,
    if(located, decimallongitude, NULL) AS x, if(located, decimallatitude, NULL) AS y, vernacularname
FROM latest LEFT JOIN names ON taxonid = taxonkey
