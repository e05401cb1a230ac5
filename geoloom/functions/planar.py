"""SQL expressions for planar calculations on coordinates and bounding boxes."""

from __future__ import annotations

from geoloom.functions.sql import double

# Select expressions that flatten a layer's bbox struct into columns.
BOUNDS = (
    "bbox.xmin AS x_min",
    "bbox.ymin AS y_min",
    "bbox.xmax AS x_max",
    "bbox.ymax AS y_max",
)


def located(longitude: str, latitude: str) -> str:
    """Check that longitude and latitude are within their valid ranges in degrees."""
    return f"({longitude} BETWEEN -180 AND 180 AND {latitude} BETWEEN -90 AND 90)"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the Euclidean distance between two points."""
    dx = f"(({x2}) - ({x1}))"
    dy = f"(({y2}) - ({y1}))"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def azimuth(dx: str, dy: str) -> str:
    """Compute a vector's azimuth in degrees clockwise from north, in [0, 360); null for a zero vector."""
    return f"IF(({dx}) = 0 AND ({dy}) = 0, NULL, abs(pmod(degrees(atan2({dx}, {dy})), 360)))"


def circular_mean(angle: str) -> str:
    """Aggregate angles into their circular mean in degrees, rounded to 4 decimals; null if the unit vectors cancel."""
    mean_sin = f"avg(sin(radians({angle})))"
    mean_cos = f"avg(cos(radians({angle})))"
    return f"IF(hypot({mean_sin}, {mean_cos}) < 1e-9, NULL, round(pmod(degrees(atan2({mean_sin}, {mean_cos})), 360), 4) % 360)"


def box(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Build a struct<xmin, ymin, xmax, ymax>, the schema of every ``bbox``."""
    return (
        f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"
    )


def bbox_literal(xmin: float, ymin: float, xmax: float, ymax: float) -> str:
    """Build a :func:`box` literal from numeric bounds."""
    return box(double(xmin), double(ymin), double(xmax), double(ymax))


def segment_bbox(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build a bounding box from two opposite corners, given in any order."""
    return box(
        f"least({x1}, {x2})",
        f"least({y1}, {y2})",
        f"greatest({x1}, {x2})",
        f"greatest({y1}, {y2})",
    )


def expand_bbox(bbox: str, margin: str) -> str:
    """Expand a bounding box by ``margin`` on every side."""
    return box(
        *(
            f"{bbox}.{side} ({margin})"
            for side in ("xmin -", "ymin -", "xmax +", "ymax +")
        )
    )


def bboxes_intersect(a: str, b: str) -> str:
    """Check whether two bounding boxes intersect, including at their boundaries."""
    return f"({a}.xmin <= {b}.xmax AND {a}.xmax >= {b}.xmin AND {a}.ymin <= {b}.ymax AND {a}.ymax >= {b}.ymin)"


def bbox_covers(a: str, b: str) -> str:
    """Check whether bounding box ``a`` covers ``b``, allowing shared boundaries."""
    return f"({a}.xmin <= {b}.xmin AND {a}.xmax >= {b}.xmax AND {a}.ymin <= {b}.ymin AND {a}.ymax >= {b}.ymax)"


def extent(bbox: str) -> str:
    """Aggregate bounding boxes into the smallest one that covers them all."""
    return box(
        f"min({bbox}.xmin)",
        f"min({bbox}.ymin)",
        f"max({bbox}.xmax)",
        f"max({bbox}.ymax)",
    )


def z_order(bbox: str, half_width: float) -> str:
    """Build a Z-order sort key for spatial locality from the bbox centre, clamped to [-half_width, half_width]."""
    cells_per_axis = 2**30

    def spread_bits(axis: str) -> str:
        normalized = (
            f"({bbox}.{axis}min + {bbox}.{axis}max) / {double(4 * half_width)} + 0.5D"
        )
        return f"bigint(conv(bin(floor(least(greatest({normalized}, 0), 1) * {cells_per_axis - 1})), 4, 10))"

    return f"{spread_bits('x')} + 2 * {spread_bits('y')}"
