-- The result of labels.label_rows, stated for DuckDB, where a cast to int rounds half to even.
WITH snapped AS (
    SELECT *, (longitude / 0.2::double)::int AS grid_column, (latitude / 0.2::double)::int AS grid_row
    FROM places WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
)
SELECT adm0name, grid_row, count(*) AS n_places, string_agg(name, ',' ORDER BY grid_column, fid) AS place_names,
    min(grid_column) * 0.2::double AS x, grid_row * 0.2::double AS y
FROM snapped GROUP BY adm0name, grid_row
