"""Map projections as SQL expressions, based on Snyder (1987), and a registry to look them up by SRID."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import position
from geoloom.functions.sql import double, let

WGS84_SRID = 4326
MERCATOR_SRID = 3857


class Projection(Protocol):
    def forward(self, longitude: str, latitude: str) -> str:
        """Project longitude and latitude to struct<x, y> in metres; null where the projection is undefined."""

    def inverse(self, x: str, y: str) -> str:
        """Convert projected coordinates back to struct<x, y> in degrees."""


@dataclass(frozen=True)
class Mercator:
    """Spherical Mercator projection. Undefined at the poles."""

    radius: float

    def forward(self, longitude: str, latitude: str) -> str:
        radius = double(self.radius)
        projected = position(
            f"{radius} * radians({longitude})",
            f"{radius} * ln(tan(pi() / 4 + radians({latitude}) / 2))",
        )
        return f"IF(abs({latitude}) < 90, {projected}, NULL)"

    def inverse(self, x: str, y: str) -> str:
        radius = double(self.radius)
        return position(
            f"degrees(({x}) / {radius})", f"degrees(atan(sinh(({y}) / {radius})))"
        )


@dataclass(frozen=True)
class LambertConic:
    """Ellipsoidal Lambert conformal conic projection. Undefined at the pole opposite the cone's apex."""

    semi_major_axis: float
    flattening: float
    parallels: tuple[float, float]
    origin_longitude: float
    origin_latitude: float
    false_easting: float = 0
    false_northing: float = 0

    def _constants(self) -> tuple[float, float, float, float]:
        """Return the eccentricity, the cone constant, and the projected radii at the equator and latitude of origin."""
        e = math.sqrt(self.flattening * (2 - self.flattening))

        def isometric_latitude(phi: float) -> float:
            return math.asinh(math.tan(phi)) - e * math.atanh(e * math.sin(phi))

        def parallel_radius(phi: float) -> float:
            return (
                self.semi_major_axis
                * math.cos(phi)
                / math.sqrt(1 - (e * math.sin(phi)) ** 2)
            )

        phi1, phi2 = map(math.radians, self.parallels)
        cone_constant = math.sin(phi1)
        if phi1 != phi2:
            cone_constant = math.log(parallel_radius(phi1) / parallel_radius(phi2)) / (
                isometric_latitude(phi2) - isometric_latitude(phi1)
            )
        rho_equator = (
            parallel_radius(phi1)
            / cone_constant
            * math.exp(cone_constant * isometric_latitude(phi1))
        )
        return (
            e,
            cone_constant,
            rho_equator,
            rho_equator
            * math.exp(
                -cone_constant * isometric_latitude(math.radians(self.origin_latitude))
            ),
        )

    def forward(self, longitude: str, latitude: str) -> str:
        e, cone_constant, rho_equator, rho_origin = self._constants()
        phi = f"radians({latitude})"
        isometric_latitude = f"sign({phi}) * asinh(tan(abs({phi}))) - {double(e)} * atanh({double(e)} * sin({phi}))"
        projected = _conic_forward(
            f"{double(rho_equator)} * exp({double(-cone_constant)} * ({isometric_latitude}))",
            f"{double(cone_constant)} * {_longitude_offset(longitude, self.origin_longitude)}",
            self.false_easting,
            self.false_northing + rho_origin,
        )
        return f"IF({latitude} = {double(math.copysign(90, -cone_constant))}, NULL, {projected})"

    def inverse(self, x: str, y: str) -> str:
        e, cone_constant, rho_equator, rho_origin = self._constants()
        # Fixed-point iteration: each step scales the latitude error by e squared.
        next_estimate = f"_stretched + {double(e)} * atanh({double(e)} * tanh(_guess))"
        latitude = let(
            f"degrees(atan(sinh(aggregate(sequence(1, 7), _stretched, (_guess, _pass) -> {next_estimate}))))",
            _stretched=f"ln(greatest(_radius / {double(rho_equator)}, 1e-300)) / {double(-cone_constant)}",
        )
        apex = (self.false_easting, self.false_northing + rho_origin)
        return _conic_inverse(
            x, y, *apex, cone_constant, self.origin_longitude, latitude
        )


@dataclass(frozen=True)
class EquidistantConic:
    """Spherical equidistant conic projection."""

    radius: float
    parallels: tuple[float, float]
    origin_longitude: float = 0
    origin_latitude: float = 0

    def _constants(self) -> tuple[float, float, float]:
        """Return the cone constant, the apex latitude in radians, and the apex northing."""
        phi1, phi2 = map(math.radians, self.parallels)
        cone_constant = (
            math.sin(phi1)
            if phi1 == phi2
            else (math.cos(phi1) - math.cos(phi2)) / (phi2 - phi1)
        )
        apex_phi = math.cos(phi1) / cone_constant + phi1
        return (
            cone_constant,
            apex_phi,
            self.radius * (apex_phi - math.radians(self.origin_latitude)),
        )

    def forward(self, longitude: str, latitude: str) -> str:
        cone_constant, apex_phi, apex_y = self._constants()
        radius = f"{double(self.radius)} * ({double(apex_phi)} - radians({latitude}))"
        return _conic_forward(
            radius,
            f"{double(cone_constant)} * {_longitude_offset(longitude, self.origin_longitude)}",
            0,
            apex_y,
        )

    def inverse(self, x: str, y: str) -> str:
        cone_constant, apex_phi, apex_y = self._constants()
        latitude = f"degrees({double(apex_phi)} - _radius / {double(self.radius)})"
        return _conic_inverse(
            x, y, 0, apex_y, cone_constant, self.origin_longitude, latitude
        )


@dataclass(frozen=True)
class VanDerGrinten:
    """Spherical Van der Grinten I projection, which maps the globe onto a circle."""

    radius: float
    origin_longitude: float = 0

    def forward(self, longitude: str, latitude: str) -> str:
        normalized_x = """CASE WHEN _east < 1e-12 OR _north >= 1 THEN 0 WHEN _north < 1e-12 THEN _east
            ELSE (_p * _p - _g * _g)
                / (_a * (_p * _p - _g) + sqrt(pow(_a * (_g - _p * _p), 2) - _d * (_g * _g - _p * _p))) END"""
        normalized_y = """CASE WHEN _east < 1e-12 OR _north >= 1 THEN _north / (1 + _cos) WHEN _north < 1e-12 THEN 0
            ELSE (_a * _a * (2 * _g - 1) + _g * _g) / (_p * (_a * _a + _g)
                + _a * sqrt(greatest(0, _a * _a * (_p * _p + 1 - 2 * _g) + _p * _p - _g * _g))) END"""
        map_radius = double(math.pi * self.radius)
        return let(
            position(
                f"sign(_turn) * {map_radius} * {normalized_x}",
                f"sign({latitude}) * {map_radius} * {normalized_y}",
            ),
            _turn=_longitude_offset(longitude, self.origin_longitude),
            _east="abs(_turn) / pi()",
            _north=f"abs({latitude}) / 90",
            _cos="sqrt(1 - _north * _north)",
            _a="abs(try_divide(1, _east) - _east) / 2",
            _g="try_divide(_cos, _north - _north * _north / (1 + _cos))",
            _p="_g * (try_divide(2, _north) - 1)",
            _d="_p * _p + _a * _a",
        )

    def inverse(self, x: str, y: str) -> str:
        """Derive longitude from the circle through the point and both poles, then solve for latitude by bisection."""
        map_radius = double(math.pi * self.radius)
        is_below_target = (
            f"{self.forward('_longitude', '(_low + _step)')}.y <= abs({y})"
        )
        bisection_steps = "transform(sequence(1, 50), _pass -> 90 / pow(2, _pass))"
        latitude = f"sign({y}) * aggregate({bisection_steps}, 0D, (_low, _step) -> _low + IF({is_below_target}, _step, 0))"
        return let(
            position(f"degrees({_longitude_offset('_longitude', 0)})", latitude),
            _across=f"2 * ({x}) / {map_radius}",
            _inside=f"1 - pow(hypot({x}, {y}) / {map_radius}, 2)",
            _share="coalesce(try_divide(_across, _inside + hypot(_inside, _across)), 0)",
            _longitude=f"{double(self.origin_longitude)} + 180 * greatest(-1, least(1, _share))",
        )


def _longitude_offset(longitude: str, meridian: float) -> str:
    """Compute the offset east of ``meridian`` in radians, wrapped to [-pi, pi]."""
    difference = f"({longitude} - {double(meridian)})"
    return f"radians({difference} - 360 * rint({difference} / 360))"


def _conic_forward(radius: str, angle: str, apex_x: float, apex_y: float) -> str:
    projected = position(
        f"{double(apex_x)} + _radius * sin(_angle)",
        f"{double(apex_y)} - _radius * cos(_angle)",
    )
    return let(projected, _radius=radius, _angle=angle)


def _conic_inverse(
    x: str,
    y: str,
    apex_x: float,
    apex_y: float,
    cone_constant: float,
    meridian: float,
    latitude: str,
) -> str:
    """Convert conic coordinates to degrees. ``latitude`` is an expression in ``_radius``, the radius from the apex."""
    sign = double(math.copysign(1, cone_constant))
    return let(
        position(
            f"degrees({_longitude_offset(f'degrees(atan2(_right, _down)) / {double(cone_constant)}', -meridian)})",
            latitude,
        ),
        _right=f"{sign} * ({x} - {double(apex_x)})",
        _down=f"{sign} * ({double(apex_y)} - ({y}))",
        _radius=f"{sign} * hypot(_right, _down)",
    )


MERCATOR = Mercator(6_378_137)
VAN_DER_GRINTEN = VanDerGrinten(6_371_000)

# Published parameters of the coordinate systems included in every registry by default.
STANDARD_PROJECTIONS: dict[int, Projection] = {
    MERCATOR_SRID: MERCATOR,
    3347: LambertConic(
        6_378_137,
        1 / 298.257222101,
        (49, 77),
        -(91 + 52 / 60),
        63.390675,
        6_200_000,
        3_000_000,
    ),
    53029: VAN_DER_GRINTEN,
    953027: EquidistantConic(6_371_000, (60, 60)),
}


class ProjectionRegistry:
    """Registry of standard and custom projections, keyed by SRID."""

    def __init__(self) -> None:
        self._projections = dict(STANDARD_PROJECTIONS)

    def add(self, srid: int, projection: Projection) -> None:
        """Register a projection. Raises ValueError if the SRID is already in use."""
        if srid in self._projections or srid == WGS84_SRID:
            raise ValueError(f"SRID {srid} is already registered")
        self._projections[srid] = projection

    def __getitem__(self, srid: int) -> Projection:
        return self._projections[srid]

    def srids(self) -> list[int]:
        return sorted(self._projections)

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per SRID, with its projection family and parameters."""
        rows = [
            (srid, type(self[srid]).__name__, json.dumps(asdict(self[srid])))
            for srid in self.srids()
        ]
        return spark.createDataFrame(rows, "srid int, family string, parameters string")
