"""A folder of input tables, read with plain Python so that tests can work out the expected results."""

from __future__ import annotations

import csv
import math
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from geoloom.sources import schemas
from geoloom.sources.store import Store
from tests import shapes
from tests.shapes import Shape

_LAYER_DIMENSIONS = {"points": 0, "lines": 1, "river": 1, "contour": 1, "railroad": 1}
_PARSERS = {
    "string": str,
    "int": int,
    "double": float,
    "timestamp": datetime.fromisoformat,
    "decimal(28,8)": Decimal,
}
_COORDINATE_COLUMNS = {
    "gazetteer": ("lon", "lat"),
    "places": ("longitude", "latitude"),
    "occurrences": ("decimallongitude", "decimallatitude"),
    "map_elements": ("lon", "lat"),
}
_TAG_PATTERN = r'"((?:[^"\\]|\\.)*)"=>"((?:[^"\\]|\\.)*)"'


class ReferenceDataset:
    """Rows also have ``at``, their position if located, or ``shape`` and its ``status``, where that applies."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def rows(self, table: str) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]
        for row in rows:
            if table in _COORDINATE_COLUMNS:
                row.at = position(
                    *(getattr(row, column) for column in _COORDINATE_COLUMNS[table])
                )
                row.shape = row.at and shapes.point(*row.at)
            elif hasattr(row, "wkb_geometry"):
                row.shape, row.status = _validate_geometry(
                    row.wkb_geometry, _LAYER_DIMENSIONS.get(row.layer, 2)
                )
        return sorted(rows, key=lambda row: next(iter(vars(row).values())))

    def located(self, table: str) -> list[SimpleNamespace]:
        return [row for row in self.rows(table) if row.at]

    @cache
    def layer(self, *layers: str) -> list[SimpleNamespace]:
        tables = ("admin_areas", "world_layers", "map_features")
        return [
            row for table in tables for row in self.rows(table) if row.layer in layers
        ]

    @cache
    def valid(self, *layers: str) -> list[SimpleNamespace]:
        return [row for row in self.layer(*layers) if row.status == "valid"]

    def repairable(self, *layers: str) -> list[SimpleNamespace]:
        return [
            row
            for row in self.layer(*layers)
            if row.status in ("valid", "self_crossing")
        ]

    def basins(self, level: int) -> list[SimpleNamespace]:
        return [row for row in self.valid("basin") if row.basin_level == level]

    @cache
    def records(self, name: str) -> list[SimpleNamespace]:
        """The good lines of a feed or a lookup file, in order."""
        layout = schemas.FEEDS.get(name) or schemas.LOOKUPS[name]
        lines = [row for row in self.rows("feed_lines") if row.feed == name]
        lines += [row for row in self.rows("lookup_lines") if row.file_name == name]
        records = []
        for row in lines:
            try:
                fields = _fields(name, layout, row)
                typed = zip(layout.columns.items(), fields, strict=True)
                values = {
                    column: None if text is None else _PARSERS[kind](text)
                    for (column, kind), text in typed
                }
            except (ValueError, ArithmeticError, csv.Error):
                continue
            records.append(SimpleNamespace(line_id=row.line_id, **values))
        return records

    @cache
    def raster(self, name: str) -> tuple[float, dict[tuple[int, int], float | None]]:
        """The pixel size and the value of every pixel."""
        strips = [row for row in self.rows("raster_strips") if row.raster == name]
        pixels = {
            (row.px0 + k, row.py): value
            for row in strips
            for k, value in enumerate(row.cells)
        }
        return strips[0].pixel_size if strips else 1, pixels

    def values_under(self, name: str, shape: Shape) -> list[float]:
        size, pixels = self.raster(name)
        return [
            pixels[cell]
            for cell in _find_intersecting_pixels(shape, size)
            if is_number(pixels.get(cell))
        ]


@cache
def _find_intersecting_pixels(shape: Shape, size: float) -> set[tuple[int, int]]:
    return shapes.find_intersecting_cells(shape, -180, 90, size, -size)


def _fields(name: str, layout, row: SimpleNamespace) -> list[str | None]:
    text = (
        row.line_text
        if "." in name
        else row.line_bytes.decode("latin-1" if name == "attributes" else "utf-8")
    )
    if name == "stations":
        return [
            text[start - 1 : start - 1 + length].strip(" ") or None
            for start, length in layout.spans
        ]
    if name.endswith(".txt"):
        return (
            []
            if text.startswith("#")
            else [None if field == r"\N" else field for field in text.split("\t")]
        )
    fields = next(csv.reader([text], delimiter=layout.delimiter, strict=True), [])
    return [] if row.line_no == 1 else [field or None for field in fields]


def _validate_geometry(wkb: bytes | None, dimension: int) -> tuple[Shape | None, str]:
    if wkb is None:
        return None, "missing"
    try:
        shape = shapes.from_wkb(wkb)
    except struct.error:
        return None, "unreadable"
    rings = [ring for dim, paths in shape.members if dim == 2 for ring in paths]
    if not shape.paths:
        return shape, "empty"
    if any(tuple(ring[0]) != tuple(ring[-1]) for ring in rings):
        return shape, "unclosed"
    if dimension not in [dim for dim, _ in shape.members]:
        return shape, "wrong_kind"
    if shape.kind == "GEOMETRYCOLLECTION":
        return shape, "collection"
    if dimension == 1 and any(len(np.unique(path, axis=0)) < 2 for path in shape.paths):
        return shape, "invalid"
    return shape, "valid" if all(map(shapes.is_simple_ring, rings)) else "self_crossing"


def position(
    longitude: float | None, latitude: float | None
) -> tuple[float, float] | None:
    in_range = (
        None not in (longitude, latitude)
        and abs(longitude) <= 180
        and abs(latitude) <= 90
    )
    return (longitude, latitude) if in_range else None


def is_number(value: float | None) -> bool:
    return value is not None and not math.isnan(value)


def desc_nulls_first_key(value: float | None) -> float:
    """A sort key for descending order with nulls first."""
    return -math.inf if value is None else -value


def digits(text: str | None, most: int = 15) -> int | None:
    return int(text) if re.fullmatch(f"[0-9]{{1,{most}}}", text or "") else None


def parse_hstore_tags(text: str | None) -> dict[str, str]:
    tags = {}
    if re.fullmatch(f"{_TAG_PATTERN}(,{_TAG_PATTERN})*", text or "", re.S):
        for pair in re.findall(_TAG_PATTERN, text, re.S):
            tags.setdefault(
                *(re.sub(r"\\(.)", r"\1", part, flags=re.S) for part in pair)
            )
    return tags


def mean(values: list[float]) -> float | None:
    return sum(values) / len(values) if values else None


def circular_mean(angles: list[float]) -> float | None:
    east, north = (
        mean([turn(math.radians(angle)) for angle in angles])
        for turn in (math.sin, math.cos)
    )
    if not angles or math.hypot(east, north) < 1e-9:
        return None
    return round(math.degrees(math.atan2(east, north)) % 360, 4) % 360


def group_rows(rows: Iterable, *columns: str) -> dict:
    """Rows by the value of one column, or by the tuple of the values of several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            fields(row, *columns) if len(columns) > 1 else getattr(row, columns[0])
        ].append(row)
    return dict(groups)


def first_row_per_key(rows: Iterable, *columns: str) -> dict:
    """The first row of each key that has no null in it."""
    return {
        key: same[0]
        for key, same in group_rows(rows, *columns).items()
        if None not in fields(same[0], *columns)
    }


def fields(row: SimpleNamespace | None, *columns: str) -> tuple:
    """Some values of a row, or nulls if there is no row."""
    return tuple(row and getattr(row, column) for column in columns)


def nearest(
    shape: Shape, rows: list, limit: float = math.inf, tolerance: float = 1e-9
) -> tuple:
    """The first of the rows that tie for being nearest to a shape, and its distance; or two nulls."""
    gaps = sorted(
        (shapes.bbox_distance(shape.bounds, row.shape.bounds), number)
        for number, row in enumerate(rows)
    )
    distances, least = {}, limit
    for gap, number in gaps:
        if gap > least + tolerance:
            break
        distances[number] = shapes.distance(shape, rows[number].shape)
        least = min(least, distances[number])
    tied = [
        number
        for number, distance in distances.items()
        if distance <= min(least + tolerance, limit)
    ]
    return (rows[min(tied)], distances[min(tied)]) if tied else (None, None)


def filter_intersecting(shape: Shape, rows: Iterable) -> list:
    return [row for row in rows if shapes.intersects(shape, row.shape)]


def moved(rows: Iterable, move: Callable) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**vars(row) | {"shape": row.shape.moved(move)}) for row in rows
    ]


def collect(frame: DataFrame) -> list[SimpleNamespace]:
    """A frame's rows; those with ``wkt`` also get it parsed, as ``shape``."""
    rows = [SimpleNamespace(**row) for row in frame.toArrow().to_pylist()]
    for row in rows:
        if hasattr(row, "wkt"):
            row.shape = row.wkt and shapes.from_wkt(row.wkt)
    return rows


def assert_rows_equal(
    rows: Iterable, columns: str, expected: Iterable[tuple], within: float = 1e-9
) -> None:
    """The named columns of the rows equal the expected tuples, in any order and up to rounding."""

    def order(value) -> tuple:
        if isinstance(value, (list, tuple)):
            return 2, [order(item) for item in value]
        if value is None or value != value:
            return 0, value is None
        return 1, float(f"{value:.9g}") if isinstance(value, float) else value

    def same(a, b) -> bool:
        if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
            return len(a) == len(b) and all(map(same, a, b))
        if isinstance(a, float) and b is not None:
            return (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=within)
                or math.isnan(a)
                and math.isnan(b)
            )
        return a == b

    actual, expected = sorted(
        (fields(row, *columns.split()) for row in rows), key=order
    ), sorted(expected, key=order)
    differences = [
        (got, wanted) for got, wanted in zip(actual, expected) if not same(got, wanted)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, as (actual, expected): {differences[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_exported_files(store: Store, name: str) -> dict[str, str]:
    """The text of each file of an export, by its path within the export."""
    folder = Path(store.location(name).removeprefix("file:"))
    files = (
        path for path in folder.rglob("*.*") if path.suffix not in (".crc", ".parquet")
    )
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}
