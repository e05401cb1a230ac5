WITH strips AS (
    SELECT DISTINCT ON (raster, py, px0) * FROM raster_strips WHERE raster IN ('dem', 'population')
),
pixels AS (
    SELECT raster, px0 + unnest(range(len(cells))) AS px, py, unnest(cells)::DOUBLE AS value FROM strips
),
candidates AS (
    SELECT *, 0.3 + 2.5 * (tx + 0.5) AS x, 0.05 + 0.4 * (ty + 0.5) AS y
    FROM (SELECT pixels.*, floor(px / 2.5)::INT + i::INT AS tx, floor(py / 0.4)::INT + j::INT AS ty
          FROM pixels, range(-1, 2) AS across(i), range(-1, 4) AS down(j))
),
taps AS (
    SELECT raster, tx, ty, value AS nearest, px + i AS px, py + j AS py,
           abs(px + i + 0.5 - x)::DOUBLE / 2.5 AS s, abs(py + j + 0.5 - y)::DOUBLE AS t
    FROM candidates, range(-5, 6) AS across(i), range(-2, 3) AS down(j)
    WHERE floor(x) = px AND floor(y) = py
),
weighted AS (
    SELECT raster, tx, ty, nearest, value, NOT isnan(value) AS has_data,
           greatest(1 - s, 0) * greatest(1 - t, 0) AS tent,
           (greatest(2 - s, 0) ** 3 - 4 * greatest(1 - s, 0) ** 3)
               * (greatest(2 - t, 0) ** 3 - 4 * greatest(1 - t, 0) ** 3) AS spline
    FROM taps JOIN pixels USING (raster, px, py)
)
SELECT raster, tx, ty, first(nearest) AS nearest,
       sum(tent * value) FILTER (tent > 0 AND has_data) / sum(tent) FILTER (has_data) AS bilinear,
       sum(spline * value) FILTER (spline > 0 AND has_data) / sum(spline) FILTER (has_data) AS cubic_spline
FROM weighted
GROUP BY raster, tx, ty
