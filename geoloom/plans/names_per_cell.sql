-- The result of grids.names_per_cell, stated for DuckDB.
WITH in_columns AS (
    SELECT *, floor(longitude / 0.2)::int + unnest([-1, 0, 1]) AS cell_i
    FROM places WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), in_cells AS (
    SELECT *, floor(latitude / 0.2)::int + unnest([-1, 0, 1]) AS cell_j FROM in_columns
)
SELECT cell_i, cell_j, count(*) AS n_places, string_agg(name, ',' ORDER BY scalerank NULLS LAST, fid) AS place_names
FROM in_cells
WHERE longitude BETWEEN cell_i * 0.2::double AND (cell_i + 1) * 0.2::double
    AND latitude BETWEEN cell_j * 0.2::double AND (cell_j + 1) * 0.2::double
GROUP BY cell_i, cell_j
