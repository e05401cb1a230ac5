-- The result of gazetteer.gazetteer_import, stated for DuckDB.
WITH fields AS (
    SELECT file_name, line_id, list_transform(string_split(line_text, chr(9)), lambda f: nullif(f, '\N')) AS f
    FROM lookup_lines WHERE NOT starts_with(line_text, '#')
), codes AS (
    SELECT DISTINCT ON (f[1]) f[1] AS code, f[2] AS name, f[3] AS notes
    FROM fields WHERE file_name = 'feature_codes.txt' AND len(f) = 3 ORDER BY line_id
), countries AS (
    SELECT DISTINCT ON (f[1]) f[1] AS iso, regexp_replace(f[16], '[-,].*', '') AS language
    FROM fields
    WHERE file_name = 'country_info.txt' AND len(f) = 19
        AND list_bool_and(list_transform([f[3], f[7], f[8], f[17]],
            lambda n: n IS NULL OR try_cast(n AS double) IS NOT NULL))
    ORDER BY line_id
), names AS (
    SELECT DISTINCT ON (geonameid, isolanguage) * FROM alt_names ORDER BY alternatenameid
)
SELECT g.geonameid, replace(g.name, '"', '''') AS name,
    if(abs(lon) <= 180 AND abs(lat) <= 90, lon, NULL) AS x, if(abs(lon) <= 180 AND abs(lat) <= 90, lat, NULL) AS y,
    codes.name AS fcode_en_name, codes.notes AS fcode_en_desc, language AS languagename, alternatename AS localname
FROM gazetteer g
LEFT JOIN codes ON code = concat(featureclass, '.', featurecode)
LEFT JOIN countries ON iso = countrycode
LEFT JOIN names ON names.geonameid = g.geonameid AND isolanguage = language
