"""Brute-force reference implementations and assertions shared across test modules."""

import math

import numpy as np
import pytest

from tests import shapes
from tests.world import is_number, filter_intersecting


def van_der_grinten(longitude, latitude):
    """Compute the Van der Grinten projection using Snyder's equations 29-1 to 29-6 as published."""
    map_radius = math.pi * 6_371_000
    theta = math.asin(abs(latitude) / 90)
    lon_ratio = longitude / 180
    if latitude == 0:
        return map_radius * lon_ratio, 0.0
    if longitude == 0 or abs(latitude) == 90:
        return 0.0, math.copysign(map_radius * math.tan(theta / 2), latitude)
    a = abs(1 / lon_ratio - lon_ratio) / 2
    g = math.cos(theta) / (math.sin(theta) + math.cos(theta) - 1)
    p, q = g * (2 / math.sin(theta) - 1), a * a + g
    denominator = p * p + a * a
    x = (
        a * (g - p * p)
        + math.sqrt(a * a * (g - p * p) ** 2 - denominator * (g * g - p * p))
    ) / denominator
    y = (p * q - a * math.sqrt((a * a + 1) * denominator - q * q)) / denominator
    return math.copysign(map_radius * x, longitude), math.copysign(
        map_radius * y, latitude
    )


def assert_delaunay(triangles, sites):
    """Assert that the triangles (arrays of three vertices) fill the sites' convex hull and have empty circumcircles."""
    sites = np.array(sites)
    total_area = sum(shapes.polygon(*vertices).area for vertices in triangles)
    assert total_area == pytest.approx(shapes.convex_hull(sites).area)
    for a, b, c in map(np.array, triangles):
        edges = np.array([b - a, c - a])
        circumcentre = np.linalg.solve(2 * edges, (edges**2).sum(axis=1))
        assert np.linalg.norm(sites - a - circumcentre, axis=1).min() >= np.linalg.norm(
            circumcentre
        ) * (1 - 1e-9)


def assert_voronoi(cells):
    """Assert that the cells, keyed by site, fill the padded extent and that no vertex is closer to another site."""
    sites = np.array(list(cells))
    padded_extent = np.ptp(sites, axis=0) + 2 * np.ptp(sites, axis=0).max()
    assert sum(cell.area for cell in cells.values()) == pytest.approx(
        padded_extent.prod(), rel=1e-9
    )
    for site_index, cell in enumerate(cells.values()):
        distances = np.linalg.norm(cell.vertices[:, None] - sites[None], axis=2)
        assert distances[:, site_index] == pytest.approx(
            distances.min(axis=1), rel=1e-9
        )


def assert_buffers(polygons, lines, get_width, tolerance, count_column):
    """Assert that the polygons cover each line's buffer and extend no further, within a relative ``tolerance``."""
    angles = np.linspace(0, math.tau, 23)
    directions = np.column_stack([np.cos(angles), np.sin(angles)])
    n_covered_paths = 0
    for polygon in polygons:
        source_lines = filter_intersecting(polygon.shape, lines)
        assert (polygon.first_fid, getattr(polygon, count_column)) == (
            source_lines[0].fid,
            len(source_lines),
        )
        assert (polygon.shape.kind, polygon.area) == (
            "POLYGON",
            pytest.approx(polygon.shape.area),
        )
        relative_distances = np.min(
            [
                shapes.distances_to_shape(polygon.shape.vertices, line.shape)
                / get_width(line)
                for line in source_lines
            ],
            axis=0,
        )
        assert np.abs(relative_distances - 1).max() <= tolerance
        for line in source_lines:
            for path in (
                path
                for path in line.shape.paths
                if shapes.points_in_polygon(path[0], polygon.shape)
            ):
                n_covered_paths += 1
                assert shapes.points_in_polygon(
                    path[:, None] + (1 - tolerance) * get_width(line) * directions,
                    polygon.shape,
                ).all()
    assert n_covered_paths == sum(len(line.shape.paths) for line in lines)


def brute_force_dbscan(keys, positions, radius, min_points):
    neighbours = {
        key: keys[np.sqrt(((positions - position) ** 2).sum(axis=1)) <= radius]
        for key, position in zip(keys.tolist(), positions)
    }
    core = {key for key in neighbours if len(neighbours[key]) >= min_points}
    clusters = shapes.components(
        core,
        ((key, other) for key in core for other in neighbours[key] if other in core),
    )
    labels = {key: min(cluster) for key, cluster in clusters.items()}
    for key in neighbours:
        cluster = min(
            (labels[other] for other in neighbours[key] if other in core), default=None
        )
        yield key, (
            "core" if key in core else "noise" if cluster is None else "border"
        ), cluster


def find_min_total_distance(positions):
    """Approximate the total distance to the geometric median using a coarse-to-fine grid search."""
    best = positions.mean(axis=0)
    search_radius = np.ptp(positions, axis=0).max()
    steps = np.linspace(-1, 1, 9)
    for _ in range(40):
        candidates = best + search_radius * np.array(
            [(dx, dy) for dx in steps for dy in steps]
        )
        total_distances = np.linalg.norm(
            positions[None] - candidates[:, None], axis=2
        ).sum(axis=1)
        best = candidates[total_distances.argmin()]
        search_radius = search_radius * 0.6
    return total_distances.min()


def left_normals(segments):
    return (
        (segments[:, 2:] - segments[:, :2])[:, ::-1]
        * [-1, 1]
        / shapes.segment_lengths(segments)[:, None]
    )


def build_corridor(line, width):
    """Return a rectangle for each segment and a bevel join on the outside of each bend."""
    segments = line.segments[shapes.segment_lengths(line.segments) > 0]
    starts = segments[:, :2]
    ends = segments[:, 2:]
    normals = width * left_normals(segments)
    polygons = [
        shapes.polygon(a + normal, b + normal, b - normal, a - normal)
        for a, b, normal in zip(starts, ends, normals)
    ]
    for vertex, prev_normal, next_normal in zip(ends, normals, normals[1:]):
        outer_sign = -np.sign(shapes.cross(prev_normal, next_normal))
        polygons.append(
            shapes.polygon(
                vertex,
                vertex + outer_sign * prev_normal,
                vertex + outer_sign * next_normal,
            )
        )
    return polygons


def sample_segments(segments, spacing):
    """Subdivide the segments and return the subsegments' midpoints, lengths and parent segment indices."""
    counts = np.ceil(shapes.segment_lengths(segments) / spacing).astype(int)
    indices = np.repeat(np.arange(len(segments)), counts)
    fractions = np.concatenate(
        [[], *((np.arange(count) + 0.5) / max(count, 1) for count in counts)]
    )[:, None]
    midpoints = segments[indices, :2] + fractions * (
        segments[indices, 2:] - segments[indices, :2]
    )
    return (
        midpoints,
        shapes.segment_lengths(segments)[indices] / counts[indices],
        indices,
    )


def offset_length(line, offset, resolution=1):
    """Estimate the offset curve's length by sampling the offset segments and the arcs at outer corners.

    Samples closer to the line than the offset distance are excluded.
    """
    segments = line.segments[shapes.segment_lengths(line.segments) > 0]
    normals = offset * left_normals(segments)
    samples_per_arc = 16 * resolution
    positions, lengths, segment_indices = sample_segments(
        segments, max(2, line.length / 500) / resolution
    )
    positions = [positions + normals[segment_indices]]
    lengths = [lengths]
    for vertex, prev_normal, next_normal in zip(segments[:, 2:], normals, normals[1:]):
        turn_angle = math.atan2(
            shapes.cross(prev_normal, next_normal), prev_normal @ next_normal
        )
        if turn_angle * offset < 0:
            angles = (
                math.atan2(prev_normal[1], prev_normal[0])
                + turn_angle * (np.arange(samples_per_arc) + 0.5) / samples_per_arc
            )
            positions.append(
                vertex + abs(offset) * np.column_stack([np.cos(angles), np.sin(angles)])
            )
            lengths.append(
                np.full(samples_per_arc, abs(turn_angle * offset) / samples_per_arc)
            )
    return np.concatenate(lengths)[
        shapes.distances_to_shape(np.concatenate(positions), line) > abs(offset) - 1e-6
    ].sum()


def pixel_centre(pixel_size, px, py):
    return -180 + (px + 0.5) * pixel_size, 90 - (py + 0.5) * pixel_size


def squares(pixel_size, pixels):
    for px, py in pixels:
        corners = [(px, py), (px + 1, py), (px + 1, py + 1), (px, py + 1)]
        if all(is_number(pixels.get(corner)) for corner in corners):
            yield [np.array(pixel_centre(pixel_size, *corner)) for corner in corners], [
                pixels[corner] for corner in corners
            ]


def clip_cell_at_level(corners, values, level):
    """Return the polygons of a marching squares cell at or above ``level``, built from corners and edge crossings."""
    ring = []
    for a, b, value_a, value_b in zip(
        corners, corners[1:] + corners[:1], values, values[1:] + values[:1]
    ):
        ring += [a] if value_a >= level else []
        ring += (
            [a + (b - a) * (level - value_a) / (value_b - value_a)]
            if (value_a >= level) != (value_b >= level)
            else []
        )
    if len(ring) == 6 and sum(values) / 4 < level:
        ring = ring[-1:] + ring[:-1] if values[0] >= level else ring
        return [shapes.polygon(*ring[:3]), shapes.polygon(*ring[3:])]
    return [shapes.polygon(*ring)] if ring else []
