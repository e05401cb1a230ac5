-- The result of rasters.raster_ingest, stated for DuckDB.
WITH pixels AS (
    SELECT DISTINCT raster, (px0 + generate_subscripts(cells, 1) - 1)::int AS px, py, file_name, pixel_size,
        unnest(cells)::double AS pixel_value
    FROM raster_strips
)
SELECT raster, px, py, file_name, -180 + (px + 0.5) * pixel_size AS x, 90 - (py + 0.5) * pixel_size AS y, pixel_value
FROM pixels
