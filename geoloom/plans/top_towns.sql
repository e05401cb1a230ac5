-- The result of census.top_towns, stated for DuckDB.
WITH states AS (
    SELECT DISTINCT ON (geoid) geoid, name FROM admin_areas WHERE layer = 'state' ORDER BY fid
), towns AS (
    SELECT *, try_cast(popestimate2022 AS bigint) AS population
    FROM admin_areas WHERE layer = 'town' AND regexp_full_match(popestimate2022, '[0-9]{1,15}')
)
SELECT fid, dense_rank() OVER (ORDER BY population DESC)::int AS town_rank, towns.name, states.name AS state_name,
    population, indicator
FROM towns JOIN states ON states.geoid = left(towns.geoid, 2)
QUALIFY town_rank <= 100
