-- The result of places.sample_elevation, stated for DuckDB.
WITH pixels AS (
    SELECT DISTINCT (px0 + generate_subscripts(cells, 1) - 1)::int AS px, py, pixel_size, unnest(cells)::double AS dem
    FROM raster_strips WHERE raster = 'dem'
), sized AS (
    SELECT *, if(abs(longitude) <= 180 AND abs(latitude) <= 90, (SELECT min(pixel_size) FROM pixels), NULL) AS size
    FROM places
), placed AS (
    SELECT fid, floor((longitude + 180) / size)::int AS px, floor((90 - latitude) / size)::int AS py FROM sized
)
SELECT fid, px, py, dem FROM placed LEFT JOIN pixels USING (px, py)
