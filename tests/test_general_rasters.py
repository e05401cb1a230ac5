"""Tests for rasters on arbitrary grids: XYZ import, resampling, and contouring at explicit levels."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from geoloom import cli
from geoloom.operators import lattices, regridding
from geoloom.operators import rasters as raster_operators
from geoloom.operators.bands import ExplicitLevels
from geoloom.operators.grids import Grid
from geoloom.operators.lattices import infer_grids
from geoloom.operators.rasters import explode_pixels
from geoloom.sources.store import Store
from geoloom.sources.xyz import import_xyz_rasters
from tests import shapes
from tests.frames import make_dataframe, layer, points
from tests.world import assert_rows_equal, collect, is_number, mean

TARGET_GRIDS = [
    Grid(0.3, 0.05, 2.5, 0.4),
    Grid(-7.13, 3.01, 0.37, 1.9),
    Grid(0.1, 0.1, 17, 11),
    Grid(2, -3, 1, 1),
]
KERNEL_WEIGHTS = {
    "average": lambda d, size: np.clip(
        np.minimum(d + 0.5, size / 2) - np.maximum(d - 0.5, -size / 2), 0, None
    ),
    "bilinear": lambda d, size: np.maximum(0, 1 - d / max(size, 1)),
    "cubic_spline": lambda d, size: np.maximum(2 - d / max(size, 1), 0) ** 3
    - 4 * KERNEL_WEIGHTS["bilinear"](d, size) ** 3,
}


def brute_force_regrid(pixels, target, kernel):
    """Resample by weighting every source pixel for each target pixel. ``target`` is in source pixel units."""
    data = np.array(
        [(*coords, value) for coords, value in pixels.items() if is_number(value)]
    ).reshape(-1, 3)

    def find_target_centres(index, offset, size):
        candidates = range(
            math.floor((index - offset) / size) - 1,
            math.ceil((index + 1 - offset) / size) + 1,
        )
        return [
            (t, offset + size * (t + 0.5))
            for t in candidates
            if math.floor(offset + size * (t + 0.5)) == index
        ]

    result = {}
    for (px, py), value in pixels.items():
        for tx, x in find_target_centres(px, target.x0, target.dx):
            for ty, y in find_target_centres(py, target.y0, target.dy):
                if kernel != "nearest":
                    weights = KERNEL_WEIGHTS[kernel](
                        abs(data[:, 0] + 0.5 - x), target.dx
                    )
                    weights *= KERNEL_WEIGHTS[kernel](
                        abs(data[:, 1] + 0.5 - y), target.dy
                    )
                    value = (
                        float(weights @ data[:, 2] / weights.sum())
                        if weights.any()
                        else None
                    )
                result[tx, ty] = value
    return result


def reference_contours(pixels, levels, grid):
    """Return (elev, px, py, heading, n_crossings, is_closed, length) per contour, from undirected segments between cell edges."""
    contours = []
    for level in levels:
        segments, crossing_coords = [], {}
        for px, py in pixels:
            corners = [(px, py), (px + 1, py), (px + 1, py + 1), (px, py + 1)]
            if not all(is_number(pixels.get(corner)) for corner in corners):
                continue
            crossed_edges = []
            for a, b in map(sorted, zip(corners, corners[1:] + corners[:1])):
                if (pixels[a] >= level) != (pixels[b] >= level):
                    crossed_edges.append(
                        edge := (a[1], a[0], "E" if a[1] == b[1] else "S")
                    )
                    fraction = (level - pixels[a]) / (pixels[b] - pixels[a])
                    crossing_coords[edge] = (a + fraction * np.subtract(b, a)) * (
                        grid.dx,
                        grid.dy,
                    )
            if len(crossed_edges) == 4 and (pixels[px, py] >= level) != (
                sum(map(pixels.get, corners)) / 4 >= level
            ):
                crossed_edges = crossed_edges[1:] + crossed_edges[:1]
            segments += zip(crossed_edges[::2], crossed_edges[1::2])
        component_by_edge = shapes.components(crossing_coords, segments)
        segments_by_contour = defaultdict(list)
        for segment in segments:
            segments_by_contour[min(component_by_edge[segment[0]])].append(segment)
        for contour_segments in segments_by_contour.values():
            edges = {edge for segment in contour_segments for edge in segment}
            length = sum(
                math.dist(crossing_coords[a], crossing_coords[b])
                for a, b in contour_segments
            )
            py, px, heading = min(edges)
            contours += [
                (
                    level,
                    px,
                    py,
                    heading,
                    len(edges),
                    len(edges) == len(contour_segments),
                    length,
                )
            ] * (length > 0)
    return contours


def make_pixels_with_gaps(width, height, seed):
    """Generate synthetic terrain centred on pixel (0, 0), with nodata values and missing pixels."""
    rng, pixels = random.Random(seed), {}
    for px in range(-width // 2, width // 2):
        for py in range(-height // 2, height // 2):
            elevation = round(
                10 * math.sin(px / 9) * math.cos(py / 7) + rng.random() * 2
            )
            if rng.random() > 0.005:
                pixels[px, py] = rng.choices(
                    [float(elevation), None, math.nan], [200, 1, 1]
                )[0]
    return pixels


def rectangle(grid, px, py):
    return shapes.box(px, py, px + 1, py + 1).moved(
        lambda i, j: (grid.x0 + i * grid.dx, grid.y0 + j * grid.dy)
    )


def make_strips_df(spark, pixels):
    px, py = (np.array(indices, np.int32) for indices in zip(*pixels))
    strips_df = raster_operators.assemble_strips(
        make_dataframe(spark, px=px, py=py, value=list(pixels.values()))
    )
    return strips_df.union(strips_df.filter("py % 3 = 0")).selectExpr(
        "*", "'hills' AS raster"
    )


@pytest.mark.parametrize("target", TARGET_GRIDS)
def test_regridding_matches_dense_convolution(spark, monkeypatch, target):
    monkeypatch.setattr(regridding, "BLOCK", 8)
    monkeypatch.setattr(regridding, "MAX_SOURCE_PIXELS_PER_BLOCK", 1000)
    pixels = make_pixels_with_gaps(50, 30, seed=1)
    source = Grid(500_000, 4_000_000, 30, -20)
    strips_df = make_strips_df(spark, pixels).cache()
    for kernel in regridding.KERNELS:
        result = collect(
            explode_pixels(
                regridding.regrid(strips_df, source, target.within(source), kernel)
            )
        )
        assert_rows_equal(
            result,
            "px py value",
            [
                (*coords, v)
                for coords, v in brute_force_regrid(pixels, target, kernel).items()
            ],
            1e-7,
        )
        assert (result[0].pixel_width, result[0].pixel_height) == pytest.approx(
            (30 * target.dx, 20 * target.dy)
        )


def test_regridding_shuffles_packed_strips_once(spark):
    strips_df = spark.range(9).selectExpr(
        "int(id) AS py", "0 AS px0", "array(1D, 2D) AS cells"
    )
    result_df = regridding.regrid(
        strips_df, Grid(0, 0, 1, -1), Grid(0, 0, 0.7, -2), "cubic_spline"
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    with pytest.raises(ValueError, match="same way"):
        regridding.regrid(strips_df, Grid(0, 0, 1, -1), Grid(0, 0, 1, 1))


@pytest.mark.parametrize("levels", [[], [1, 1], [2, 1], [0, math.nan], [math.inf]])
def test_explicit_levels_rejects_invalid_input(levels):
    with pytest.raises(ValueError, match="ascend"):
        ExplicitLevels(levels)


def test_infer_grids_selects_grid_matching_most_points(spark):
    def make_grid_points(columns, rows, x0, y0, dx=1.0):
        return [(x0 + i * dx, y0 + j) for i in range(columns) for j in range(rows)]

    groups = {
        # The two smaller grids share an x alignment, which would be the most common if y were ignored.
        "joint": make_grid_points(5, 5, 0, 0)
        + make_grid_points(4, 4, 0.5, 0.25)
        + make_grid_points(4, 4, 20.5, 0.75),
        "tie": make_grid_points(3, 2, 0, 0, dx=2) + make_grid_points(3, 2, 100, 0),
        "nudged": make_grid_points(4, 4, 0, 0) + [(9.016, 0)],
        "one row": make_grid_points(5, 1, 0, 0),
    }
    names = [name for name, positions in groups.items() for _ in positions]
    grids = collect(
        infer_grids(points(spark, sum(groups.values(), []), name=names), ["name"])
    )
    expected = [
        ("joint", -0.5, 4.5, 1.0, 1.0),
        ("tie", -0.5, 1.5, 1.0, 1.0),
        ("nudged", -0.494, 3.5, 1.0, 1.0),
    ]
    assert_rows_equal(
        grids, "name origin_x origin_y pixel_width pixel_height", expected
    )


def test_long_scan_line_is_sorted_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(lattices, "POINTS_PER_STRETCH", 50)
    xs = np.append(
        np.unique(np.random.default_rng(0).integers(-2000, 2000, 1500)) / 4, 1e30
    )
    gaps_df = lattices._compute_neighbour_gaps(
        points(spark, [(x, 7) for x in xs], raster=["strip"] * len(xs)), ["raster"]
    )
    rows = sorted(
        gaps_df.filter("_axis = 'x'").select("_at", "_gap", "_stretch").collect()
    )
    assert [gap for _, gap, _ in rows] == [None, *np.diff(xs)]
    assert (
        np.unique([chunk_id for _, _, chunk_id in rows], return_counts=True)[1].max()
        < 75
    )


def test_xyz_import_deduplicates_heavily_skewed_pixel(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [f"{x} {y} 5" for x in range(20) for y in range(10)] + ["3 4 1"] * 100
    (tmp_path / "in" / "dem.xyz").write_text("\n".join(lines))
    pixels_df = import_xyz_rasters(spark, str(tmp_path / "in"), store.folder)
    assert dict(pixels_df.groupBy("value").count().collect()) == {5: 199, 1: 1}
    rejects_df = (
        store.read("raster_rejects")
        .filter("problem = 'repeated'")
        .selectExpr("string(line_bytes) AS line")
    )
    assert dict(rejects_df.groupBy("line").count().collect()) == {
        "3 4 1": 99,
        "3 4 5": 1,
    }


def test_xyz_import_materializes_per_pixel_rows_only_once(
    spark, store, tmp_path, written_rows
):
    pixels = [(x, y) for x in range(200) for y in range(40) if (x + y) % 97]
    (tmp_path / "dem.xyz").write_text("".join(f"{x} {-y} {x * y}\n" for x, y in pixels))
    zones_df = layer(
        spark, [shapes.box(62.9, -50, 130.1, 1), shapes.box(-1, -50, 180.1, 1)], "fid"
    )
    rows = collect(
        import_xyz_rasters(
            spark, str(tmp_path / "dem.xyz"), store.folder, zones=zones_df
        )
    )
    expected = [
        (x, y, x * y, 0 if 63 <= x <= 130 else 1 if x <= 180 else None)
        for x, y in pixels
    ]
    assert_rows_equal(rows, "px py value zone_fid", expected)
    assert sum(written_rows) < 1.5 * len(pixels)


def test_cli_imports_resamples_and_contours_raster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "ramp.xyz").write_text(
        "".join(f"{x} {y} {x}\n" for x in range(5, 400, 10) for y in range(5, 99, 10))
    )
    source = f"{tmp_path}/ramp.xyz"
    commands = (
        "import-xyz --srid 3857",
        "regrid --raster ramp --pixel 20 25",
        "contours --raster ramp --levels 123",
    )
    for command in commands:
        output = f"{tmp_path}/{command.split()[0]}"
        cli.main([*command.split(), "--source", source, "--output", output])
        source = output
    (line,) = collect(Store(spark, source).read("contour_lines"))
    assert (line.srid, *line.bbox.values()) == pytest.approx(
        (3857, 123, 12.5, 123, 87.5)
    )
