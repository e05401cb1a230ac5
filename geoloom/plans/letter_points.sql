-- The result of labels.letter_points, stated for DuckDB.
WITH numbered AS (
    SELECT *, unnest(range(1, length(asciiname) + 1))::int AS letter_no
    FROM gazetteer WHERE featureclass = 'P' AND population > 0 AND abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT geonameid, letter_no, substring(asciiname, letter_no, 1) AS letter,
    (lon::varchar::decimal(12, 1) + 0.1 * letter_no)::decimal(12, 1) AS x, lat::varchar::decimal(12, 1) AS y
FROM numbered
