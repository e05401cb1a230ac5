"""Small input tables of edge-case rows for tests. All names, IDs, coordinates and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geoloom.sources import schemas
from tests import shapes

NAN = math.nan
TOWN_CENTRE = (-8_839_000, 5_412_000)
INVALID_GEOMETRIES = (
    None,
    b"\x01\x03\x00\x00\x00\x01",
    "POLYGON EMPTY",
    "POLYGON ((-80 43, -79 43, -79 44, -80 44))",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in schemas.TABLE_SCHEMAS[table].items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_input_tables(output_dir: Path, empty: bool = False) -> Path:
    """Write all input tables as Parquet with shuffled rows, or with no rows if ``empty`` is true."""
    builders = (
        gazetteer,
        alt_names,
        places,
        occurrences,
        vernacular_names,
        admin_areas,
        world_layers,
    )
    for builder in (
        *builders,
        raster_strips,
        map_features,
        map_elements,
        feed_lines,
        lookup_lines,
    ):
        rows = [] if empty else builder()
        random.Random(0).shuffle(rows)
        write_table(output_dir / f"{builder.__name__}.parquet", builder.__name__, rows)
    return output_dir


def _rows(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in rows
    ]


def _assign_row_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, 1)]


def _encode_layer_rows(
    rows: list[dict], origin: tuple[float, float] = (0, 0)
) -> list[dict]:
    """Replace each row's ``shape`` with ``wkb_geometry`` and assign a ``fid``.

    Bounding boxes and WKT are translated by ``origin`` and encoded as WKB. Raw bytes and nulls pass through unchanged.
    """
    for row in rows:
        shape = row.pop("shape")
        if isinstance(shape, (tuple, str)):
            parsed = (
                shapes.box(*shape)
                if isinstance(shape, tuple)
                else shapes.from_wkt(shape)
            )
            shape = shapes.to_wkb(
                parsed.moved(lambda x, y: (x + origin[0], y + origin[1]))
            )
        row["wkb_geometry"] = shape
    return _assign_row_ids("fid", rows)


def _bow_tie_wkt(xmin: float, ymin: float, xmax: float, ymax: float) -> str:
    return f"POLYGON (({xmin} {ymin}, {xmax} {ymax}, {xmax} {ymin}, {xmin} {ymax}, {xmin} {ymin}))"


def gazetteer() -> list[dict]:
    rng = random.Random(1)
    rows = _rows(
        "name asciiname lon lat featureclass featurecode countrycode population elevation dem",
        (
            'The "Old" Ford',
            "Ford",
            -79.45,
            43.65,
            "P",
            "PPLC",
            "AA",
            1_204_000,
            None,
            80,
        ),
        ("Fórd", "Ford", -79.45, 43.65, "P", "PPL", "AA", None, 5, 80),
        (None, "a 𝔅-c", 179.95, -0.04, "P", "PPLX", None, 3, None, None),
        (" odd ", "", 0.25, -0.25, "P", "ppl", "", 7, None, 0),
        ("Nowhere", None, None, 44.0, None, "MT", "BB", 0, None, -9999),
        ("Lost", "Lost", NAN, 44.0, "T", "MT", "BB", 0, None, None),
        ("North Pole", "Pole", 10.0, 90.0, "T", "MT", "ZZ", 0, None, 0),
        ("South Pole", "Pole", -180.0, -90.0, "H", None, "ZZ", 0, None, 2800),
        ("Origin", "Origin", 0.0, 0.0, "H", "SEA", "a/b", 0, None, None),
        ("Twin A", "Twin", -80.5, 43.5, "T", "MT", "AA", 0, 4000, 3900),
        ("Twin B", "Twin", -80.5, 43.5, "T", "MT", "AA", 0, None, 3900),
        (None, None, -80.25, 43.55, "T", "MT", "AA", 0, None, None),
        *(
            (f"Row {k}", "Row", -78.0, 43.0 + k / 4, "T", "HLL", "BB", 0, None, k)
            for k in range(3)
        ),
        *(
            (
                f"Square {k}",
                "Sq",
                -81.0 + k % 2,
                42.5 + k // 2,
                "T",
                None,
                None,
                0,
                None,
                k,
            )
            for k in range(4)
        ),
        *(
            (
                f"Town {k}",
                f"T{k}",
                -81.0 + 2 * k,
                43.0,
                "P",
                "PPL",
                "AA",
                500 * (k % 3),
                None,
                9,
            )
            for k in range(8)
        ),
        *(
            (
                f"Peak {k}",
                "Peak",
                rng.uniform(-82, -78),
                rng.uniform(42, 45),
                "T",
                "MT",
                "AA",
                0,
                None,
                100 * (k % 7),
            )
            for k in range(25)
        ),
    )
    return _assign_row_ids("geonameid", rows)


def alt_names() -> list[dict]:
    names = [
        (1, "en", "Oldford"),
        (1, "qa", "Förda"),
        (1, "qa", "Later"),
        (2, "qa", None),
        (2, "qa", "Hidden"),
    ]
    names += [
        (5, "", "Blank"),
        (10, "link", "page"),
        (10, "qa", "Tvin"),
        (999, "qa", "Unknown"),
        (3, None, "None"),
    ]
    return _assign_row_ids(
        "alternatenameid", _rows("geonameid isolanguage alternatename", *names)
    )


def places() -> list[dict]:
    rows = _rows(
        "name nameascii adm0name adm0_a3 iso_a2 scalerank pop_max geonamesid article_title longitude latitude",
        (
            'Old | "Ford"',
            "Ford",
            "Aland",
            "AAA",
            "AA",
            0,
            900,
            1,
            "Ford",
            -79.455,
            43.645,
        ),
        ("Border", "Twin", "Aland", "AAA", "AA", 3, None, -1, 'The "Gap"', -80.0, 43.0),
        ("two\nlines\r", "Ford", "Aland", "AAA", "AA", 3, 900, 2, "ford", -80.4, 43.5),
        ("", None, "Aland", "AAA", "-99", None, -99, None, None, -80.4, 43.5),
        (None, "x", "Bland", "BBB", "BB", 4, 5, 5, "Offsetless", -78.0, 43.1),
        (" Lake ", "Lake", None, "AAA", None, 12, 5, 1, "", -81.25, 44.25),
        ("Sea \\N", "Sea", "Aland", "BBB", "CC", -2, 1, None, "Other", 30.3, -20.1),
        ("Opposite", "Opp", "Far", "BBB", "DD", 11, 1, None, None, 101.0, -43.4),
        ("Polar", "Polar", "Far", "ZZZ", "ZZ", 2, 1, None, None, 11.0, -89.5),
        ("Border", "Dup", "Aland", None, "AA", 1, 20, None, None, -79.9995, 43.0004),
        ("Lost", "Lost", "Aland", "AAA", "AA", 1, 1, None, None, NAN, 43.0),
        ("Beyond", "Beyond", "Aland", "AAA", "AA", None, 1, None, None, 2e6, 95.005),
        (None, None, None, None, None, None, None, None, None, None, None),
    )
    return _assign_row_ids(
        "fid",
        [
            row | {"name_en": "English", "name_qa": row["nameascii"], "adm1name": "#é"}
            for row in rows
        ],
    )


def occurrences() -> list[dict]:
    rng = random.Random(2)
    early = datetime(2024, 1, 1, tzinfo=UTC)
    late = datetime(2024, 6, 1, tzinfo=UTC)
    rows = _rows(
        "gbifid lastinterpreted taxonkey species decimallongitude decimallatitude",
        (1, late, 1, "Avis una", -81.0, 43.0),
        (1, late, 1, "Avis una", -81.0, 43.0),
        (1, early, 2, "Avis una", -79.0, 44.0),
        (2, None, 2, "avis una", -80.0, 43.5),
        (2, early, None, None, None, 43.5),
        (3, None, 3, None, 0.0, 0.0),
        (4, early, 3, None, -0.0, 1.0),
        (5, early, 9, "Lone", 200.0, 10.0),
        (6, early, 9, "Lone", -81.25, 44.25),
        (7, early, 9, "", NAN, NAN),
        *((10 + k, early, 1, "Chain", 20 + 0.99 * k, -5.0) for k in range(12)),
        *((30 + k, early, 2, "Heap", -79.1, 43.1) for k in range(20)),
        *(
            (60 + k, early, 2, "Heap", rng.gauss(-79, 2), rng.gauss(43, 1))
            for k in range(30)
        ),
    )
    common_fields = {"datasetkey": "first", "eventdate": date(1999, 12, 31)}
    return [row | common_fields | {"scientificname": row["species"]} for row in rows]


def vernacular_names() -> list[dict]:
    names = [
        (1, "wren", "en"),
        (1, "wren", "en"),
        (1, "Zaunkönig", "de"),
        (1, "", "fr"),
        (1, None, "en"),
    ]
    return _rows(
        "taxonid vernacularname lang",
        *names,
        (2, "Auk", "EN"),
        (2, "éider", "en"),
        (3, None, "en"),
    )


def admin_areas() -> list[dict]:
    west_wkt = """MULTIPOLYGON (((-82 42, -80 42, -80 45, -81.3 45.6, -82 45, -81.6 43.4, -82 42),
        (-81.5 44, -81 44, -81 44.5, -81.5 44.5, -81.5 44)), ((-82.3 42.1, -82.1 42.1, -82.2 42.3, -82.3 42.1)))"""
    angles = [k % 300 * math.tau / 300 for k in range(301)]
    radii = [1 + 0.3 * math.sin(9 * angle) for angle in angles]
    star_coords = ", ".join(
        f"{25 + r * math.cos(a):.6f} {-5 + r * math.sin(a):.6f}"
        for r, a in zip(radii, angles)
    )
    rows = _rows(
        "name iso_a2 adm0_a3 fips_10 continent subregion shape",
        ("St. West", "AA", "AAA", "-99", "New Land", "Lakes", west_wkt),
        ("St West", "BB", "BBB", "-99", "New Land", "Lakes", (-80, 42, -77.5, 45)),
        ("Over/lap", "-99", "BBB", "OV", "New Land", None, (-78, 44, -77, 45.5)),
        ("Pole", "ZZ", "ZZZ", "-99", "Ice", None, (10, -90, 12, -85)),
        ("Stér", None, None, None, None, "Isles", f"POLYGON (({star_coords}))"),
        (
            "Tangle",
            "TT",
            "TTT",
            "TA",
            "New Land",
            "Lakes",
            _bow_tie_wkt(-77.4, 42, -76.6, 43),
        ),
        layer="subunit",
    )
    rows += _rows(
        "layer geoid name popestimate2022 popestimate2023 indicator shape",
        ("state", "01", "First", "800", "801", "5", (-82, 42, -78, 45)),
        ("state", "01", "Repeat", "1", "2", "5", (10.2, -89, 10.4, -88)),
        ("state", "02", None, "0", "5", None, None),
        (
            "county",
            "01001",
            "Bay, East",
            "1600000",
            "1600080",
            "12.5",
            (-79.5, 43.5, -79, 44),
        ),
        (
            "county",
            "01002",
            "Bay West",
            "N",
            "2000000",
            "12.5",
            (-80.5, 43.5, -79.5, 44),
        ),
        (
            "county",
            "02001",
            None,
            "3000000",
            "2999850",
            "100",
            (-81, 42.5, -80.5, 43.5),
        ),
        ("county", "03001", "Stateless", "1", "5000000", "0", (-81.1, 42.4, -80.7, 43)),
        (
            "county",
            "01003",
            "Tangle",
            "1,204",
            "(X)",
            "40",
            _bow_tie_wkt(-79.6, 43.4, -79.3, 43.9),
        ),
        ("county", None, "abba", "", "150000\n", "100.5", (-78.5, 42.2, -78.3, 42.4)),
        *(
            ("county", "01009", "Broken", "1", "9000000", "77.", shape)
            for shape in INVALID_GEOMETRIES
        ),
        ("county", "01010", "Shapeless", "1", "1", "99", None),
        (
            "district",
            "01001001",
            "Inner",
            None,
            None,
            None,
            (-79.45, 43.6, -79.35, 43.7),
        ),
        ("block", "01001001001", "Broken first", None, None, None, None),
        ("block", "01001001001", "A", None, None, None, (-79.45, 43.6, -79.4, 43.7)),
        (
            "block",
            "01001001001",
            "A again",
            None,
            None,
            None,
            (-79.45, 43.6, -79.35, 43.7),
        ),
        ("block", "01002001002", "B", None, None, None, (-79.4, 43.6, -79.35, 43.7)),
        *(
            (
                "town",
                f"01{k}",
                f"T{k}",
                str(k // 2),
                "1",
                "",
                (-79.4 + k / 20, 43.6, -79.3, 43.7),
            )
            for k in (0, 1, 4, 5)
        ),
        (
            "town",
            "019",
            None,
            "N",
            "1",
            None,
            "POLYGON ((-79.45 43.8, -79.1 43.81, -79.45 43.82, -79.45 43.8))",
        ),
        (
            "town",
            "021",
            "On the line",
            "007",
            "1",
            None,
            (-79.75, 43.625, -79.25, 43.875),
        ),
        ("town", "031", "Stateless", "99", "1", None, (-80.9, 42.6, -80.8, 42.7)),
    )
    return _encode_layer_rows(rows)


def world_layers() -> list[dict]:
    polygon_with_hole = "POLYGON ((-82 42, -79 42, -79 45, -82 45, -82 42), (-81.5 44, -81 44, -81 44.5, -81.5 44.5, -81.5 44))"
    concave_polygon = "POLYGON ((-79 42, -78.5 42, -78 42, -78 44, -78.3 44, -78.3 42.5, -78.7 42.5, -78.7 44, -79 44, -79 42))"
    rows = _rows(
        "basin_level hybas_id up_area shape",
        *((level, level, 10.0, polygon_with_hole) for level in (1, 6, 8, 12)),
        *(
            (level, level + 100, None, (-79.5, 42.1, -77.2, 44.9))
            for level in (1, 6, 6, 12)
        ),
        (6, 7, NAN, (-78.6, 45.05, -78.55, 45.1)),
        *((level, 2, 1.0, (-90, 44, -89, 45)) for level in (1, 12)),
        (8, 9, 1.0, _bow_tie_wkt(-79.2, 42.2, -77.9, 43.1)),
        (None, None, None, None),
        layer="basin",
    )
    rows += _rows(
        "eco_name biome shape",
        ("Wood", 1, polygon_with_hole),
        ("Wood", 1, concave_polygon),
        ("Wood", 1, (-78, 44, -77.5, 44.5)),
        ("Wood", 1, (-78, 44, -77.5, 44.5)),
        (
            None,
            None,
            "MULTIPOLYGON (((24 -6, 26 -6, 25 -4, 24 -6)), ((-94 43, -93 43, -93 44, -94 43)))",
        ),
        (None, 99, "POLYGON ((-95 42, -93.5 42, -95 43.5, -95 42))"),
        ("Tangle", 2, _bow_tie_wkt(-81.9, 42.2, -80.3, 43.3)),
        *(("Broken", 2, shape) for shape in INVALID_GEOMETRIES),
        layer="ecoregion",
    )
    rows += _rows(
        "gridcode shape",
        (101, (-83, 47, -82, 48)),
        (
            999,
            "GEOMETRYCOLLECTION (POLYGON ((0 0, 1 0, 1 1, 0 0)), LINESTRING (0 0, 5 5), POINT (2 2))",
        ),
        (None, "GEOMETRYCOLLECTION (POINT (2 2))"),
        (101, "LINESTRING (0 0, 5 5)"),
        layer="climate",
    )
    rows += _rows(
        "upland_skm hybas_l12 tec_cl_cmj ord_clas shape",
        (
            2500.0,
            12,
            1,
            1,
            "LINESTRING (-82.5 43, -81 43, -80.5 43.005, -80.3 43.007, -79 44.5, -77 43)",
        ),
        (2500.0, 12, 1, 2, "LINESTRING (-77 43, -79 44.5)"),
        (
            1000.0,
            12,
            None,
            1,
            "MULTILINESTRING ((-80 42.5, -80 44.5), EMPTY, (-78.5 42.3, -78.2 42.2))",
        ),
        (20000.0, None, None, 1, "LINESTRING (-81.5 43, -80.75 43, -81.25 44.25)"),
        (NAN, None, 1, 1, "LINESTRING (-77.5 42.5, -76.2 42.5)"),
        (None, 5, 1, None, "LINESTRING (50 0, 50.4 0.4)"),
        (900.0, 5, 1, 1, None),
        layer="river",
    )
    rows += _rows(
        "elev shape",
        *(
            (elevation, "LINESTRING (-81 43.4, -80 43.4, -80 44, -81 44, -81 43.4)")
            for elevation in (100.0, 100.0, None, None)
        ),
        (
            0.0,
            "MULTILINESTRING ((-79 43, -78 44, -78 43, -79 44, -79 43), EMPTY, (-77 43, -77 43, -76 43))",
        ),
        (-100.0, "LINESTRING (-81.4 44.1, -81.1 44.1, -81.4 44.1)"),
        (NAN, "LINESTRING (-80.55 43.5, -80.55 43.6)"),
        (5.0, "LINESTRING (1 1, 1 1)"),
        layer="contour",
    )
    tracks = (
        "LINESTRING (-82 42.2, -79.3 43, -79.25 43.05, -82 42.2)",
        "LINESTRING (1.1 1.1, 1.15 1.15)",
    )
    rows += _rows(
        "shape",
        *zip(tracks),
        ("MULTILINESTRING ((0 0, 0.1 0), (0.2 0.6, 1.8 0.6))",),
        layer="railroad",
    )
    return _encode_layer_rows(rows)


def raster_strips() -> list[dict]:
    rng = random.Random(3)
    pixel_fns = {
        "dem": lambda px, py: rng.choice([-300, 0, 400, 1000, 1700, 2600]),
        "aspect": lambda px, py: rng.choice([350, 10, 90, 270]),
        "accum": lambda px, py: rng.uniform(0, 50),
        "population": lambda px, py: 70 * (px - 392) + 10 * (py - 178),
    }
    rows = []
    for raster, pixel_fn in pixel_fns.items():
        pixel_size = 0.5 if raster == "accum" else 0.25
        for py in range(int(44.5 / pixel_size), int(48 / pixel_size)):
            for px0 in range(int(94 / pixel_size), int(104 / pixel_size), 7):
                cells = [
                    (
                        rng.choice([None, NAN])
                        if rng.random() < 0.04
                        else pixel_fn(px0 + k, py)
                    )
                    for k in range(7)
                ]
                strip = (raster, f"{raster}.tif", pixel_size, py, px0, cells)
                rows += (
                    _rows("raster file_name pixel_size py px0 cells", strip)
                    * rng.choices([0, 1, 2], [1, 20, 3])[0]
                )
    return [*rows, rows[0] | {"px0": 0, "cells": []}]


def map_features() -> list[dict]:
    rng = random.Random(4)
    multipoint_tags = (
        '"amenity"=>"place_of_worship","brand"=>"Bell","wikipedia"=>"qa:B"'
    )
    rows = _rows(
        "name place other_tags shape",
        (
            "Café",
            None,
            '"amenity"=>"cafe","brand"=>"Ulda","brand"=>"Other","Wikipedia"=>"qa:C"',
            "POINT (50 50)",
        ),
        (
            None,
            None,
            r'"amenity"=>"place_of_worship","note"=>"a \"b\"=>\"c\", wikipedia \\"',
            "POINT (200 100)",
        ),
        (
            "Stop",
            None,
            '"public_transport"=>"station","old_station"=>"subway","wheelchair"=>" YES "',
            "POINT (0 0)",
        ),
        ("Cut", "neighbourhood", '"amenity"=>"bar","brand"=>"Ul', "POINT (390 20)"),
        (
            "Shop",
            None,
            '"brand"=>"ulda ",""=>"","wheelchair"=>"limited"',
            "POINT (1000 2000)",
        ),
        (
            "Long",
            None,
            '"brand"=>"Ulda","note"=>"' + 'x\\"' * 20_000 + '"',
            "POINT (50 50)",
        ),
        ("Nowhere", None, '"amenity"=>"cafe"', None),
        *(
            (None, None, None, f"POINT ({x} 900)")
            for x in (0, 1, 2, 3, 50, 150, 250, 297, 298, 299, 300, 400)
        ),
        *(
            (None, None, "", f"POINT ({rng.randrange(600)} {rng.randrange(500)})")
            for _ in range(40)
        ),
        (
            "Chapels",
            None,
            multipoint_tags,
            "MULTIPOINT ((-900000 70), (30 41), (60 70), (60 70), (2010 2010))",
        ),
        layer="points",
    )
    rows += _rows(
        "name highway shape",
        *(
            (f"Avenue {k % 2}", "primary", f"LINESTRING ({200 * k} -20, {200 * k} 420)")
            for k in range(3)
        ),
        *(
            (
                f"Street {k}",
                "secondary",
                f"LINESTRING (-20 {200 * k}, 200 {200 * k}, 420 {200 * k})",
            )
            for k in range(3)
        ),
        ("Street 0", "secondary", "LINESTRING (300 0, 100 0)"),
        (
            "Loop",
            "tertiary",
            "LINESTRING (250 250, 350 250, 350 350, 250 350, 250 250)",
        ),
        (None, "residential", "LINESTRING (200 300, 250 300)"),
        (None, "residential", "LINESTRING (0 0, 200 200, 170 20)"),
        ("Bend", "motorway", "LINESTRING (600 0, 900 0, 900 300, 1100 450)"),
        (None, None, "LINESTRING (100 205, 100 300)"),
        (None, None, "LINESTRING (108 310, 108 215)"),
        ("Dot", "primary", "LINESTRING (5 5, 5 5)"),
        ("Void", "primary", "LINESTRING EMPTY"),
        layer="lines",
    )
    polygon_with_hole = "POLYGON ((0 0, 200 0, 200 200, 0 200, 0 0), (120 120, 180 120, 180 180, 120 180, 120 120))"
    rows += _rows(
        "name admin_level building other_tags shape",
        ("City", "8", None, '"border_type"=>"city"', (-10, -10, 400, 300)),
        ("Yard", "9", None, "cut off", polygon_with_hole),
        (None, "9", None, None, (2000, 2000, 2050, 2050)),
        ("Tangle", "9", "yes", '"height"=>"12,5"', _bow_tie_wkt(0, 0, 90, 90)),
        (
            "In the hole",
            None,
            "yes",
            '"height"=>".8","levels"=>"3 or 4.5"',
            (140, 140, 160, 160),
        ),
        (
            None,
            None,
            "yes",
            '"height"=>"12.5 m","building:levels"=>"04"',
            (400, 300, 430, 330),
        ),
        (
            None,
            None,
            "hut",
            '"height"=>"99999999999","building:levels"=>" 4"',
            (400, 300, 430, 330),
        ),
        (
            "Park",
            None,
            None,
            '"protection_title"=>"State Park","x"=>"construction"',
            (400, 0, 450, 50),
        ),
        *(
            ("Broken", "8", "yes", '"levels"=>"tall"', shape)
            for shape in INVALID_GEOMETRIES
        ),
        layer="polygons",
    )
    rows = [
        row | {"extract_name": "town", "osm_id": index % 80 or None}
        for index, row in enumerate(rows)
    ]
    rows = [
        row | {"landuse": (None, "park", "Park")[index % 3]}
        for index, row in enumerate(rows)
    ]
    rows += _rows(
        "extract_name layer highway shape",
        ("Flat", "lines", "trunk", "LINESTRING (-20 0, 200 0, 420 0)"),
    )
    return _encode_layer_rows(rows, TOWN_CENTRE)


def map_elements() -> list[dict]:
    node_coords = [
        (0, 0),
        (4, 0),
        (4, 4),
        (0, 4),
        (1, 1),
        (2, 1),
        (2, 2),
        (6, 4),
        (6, 6),
        (None, 1),
        (0, 100),
    ]
    node_tags = {
        1: '{"name": "Gate", "a\\"b": "c\\\\d"}',
        2: "{}",
        3: "[1]",
        4: '{"cut": ',
        10: '{"lost": "yes"}',
    }
    rows = [
        {
            "element_id": f"n{node_id}",
            "lon": lon,
            "lat": lat,
            "tags": node_tags.get(node_id),
        }
        for node_id, (lon, lat) in enumerate(node_coords, 1)
    ]
    area = {"type": "multipolygon", "name": "Area"}
    route = {"type": "route"}
    path = {"highway": "path"}
    ways = [
        ("1 2 3", None),
        ("1 4 3", path),
        ("5 6 7 5", {"building": "yes"}),
        ("3 8 9 3", path),
        ("1", path),
    ]
    ways += [
        ("1 99", path),
        ("1 11", None),
        ("", path),
        ("1 2 1", {"landuse": "strip"}),
    ]
    relations = [
        ("1 -3 2", area),
        ("2 1 4", area),
        ("1", area),
        ("1 2 99", area),
        ("", area),
        ("2 4 2", route),
    ]
    relations += [
        ("1 5", route),
        ("7", route),
        ("1 2", {"type": "site"}),
        ("1 2 -1", {"type": "boundary"}),
    ]
    for element_type, member_type, elements in (
        ("w", "n", ways),
        ("r", "w", relations),
    ):
        for osm_id, (members, tags) in enumerate(elements, 1):
            refs = [member_type + ref.lstrip("-") for ref in members.split()]
            roles = (
                ["inner" if "-" in ref else "" for ref in members.split()]
                if element_type == "r"
                else None
            )
            rows += _rows(
                "element_id refs ref_roles tags",
                (f"{element_type}{osm_id}", refs, roles, tags and json.dumps(tags)),
            )
    return rows + rows[::3]


def _lines(files: dict[str, list]) -> list[tuple]:
    ids = count(1)
    return [
        (next(ids), name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def feed_lines() -> list[dict]:
    def make_month_line(
        station: str, month: int, value: object, element: str = "TMAX"
    ) -> str:
        return (
            f"{station},2020,{month},{element}"
            + f",{value},,,0" * 28
            + ",999,,X,0,-9999,,,,,,,"
        )

    sites = [
        (f"S{k:02}", 2.5 * k - 50, 7.0 * k - 140, 90.0 * (k % 9)) for k in range(44)
    ]
    stations = [
        f"{name:12}{lat:8.4f} {lon:9.4f} {elevation:6.1f} XB NAME OF {name}"
        for name, lat, lon, elevation in sites
    ]
    stations += [
        stations[1].replace("NAME", "COPY"),
        "S98          unknown",
        "S97           1.0000    2.0000 -999.9",
        "",
    ]
    daily = [",".join(schemas.FEEDS["daily"].columns)]
    for name, lat, _, elevation in sites:
        for month in (1, 4, 7):
            temperature = (
                300
                - 4 * abs(lat)
                - 0.06 * elevation
                - 2 * lat * math.cos((month - 1) * math.pi / 6)
            )
            daily.append(make_month_line(name, month, round(temperature)))
    daily += [
        daily[1],
        make_month_line("S97", 1, 5),
        make_month_line("S98", 1, 5),
        make_month_line("S01", 13, 5),
        make_month_line("S01", 2, "n/a"),
    ]
    daily += [
        make_month_line("", 2, 5, '"T,""X"""'),
        make_month_line("S01", 3, -9999),
        "S01,2020",
        "",
    ]
    reports = [
        "station_id,observed_at,latitude,longitude,temp,wind_sp,wx,sky",
        "A,2024-03-20T04:40:00Z,43.0,-80.0,1.5,3,-SHRA BR,OVC",
        "A,2024-03-20T04:40:00Z,43.0,-80.0,1.5,3,-SHRA BR,OVC",
        'A,2024-03-20T04:40:00Z,43.0,-80.0,2.5,,"+TS,  RA_1é",',
        "A,2024-03-19T23:59:59Z,44.0,-81.7,NaN,3,,FEW",
        "B,2024-03-20T05:00:00Z,43.0,-80.0,,1,,",
        "B,2024-03-20T06:00:00Z,,-80.0,9,1,,",
        "C,2024-03-20T05:00:00Z,-5.0,25.0,-0.5,1,FG,",
        ",2024-03-20T05:10:00Z,-5.0,25.0,0.5,1,,",
        "D,,1,1,1,1,,",
        "D,soon,1,1,1,1,,",
        'D,2024-03-20T05:00:00Z,1,1,1,1,"open,',
        b"D,2024-03-20T05:00:00Z,1,1,1,1,\xff,",
    ]
    attributes = [",".join(schemas.FEEDS["attributes"].columns), "01,cut off", ""]
    attributes += [
        b'01,Prov\xe9,01001,"Bay, East","Sainte-Cl\xe9 ""A""",01001001,01001001001, 38,15,0.6'
    ] * 2
    attributes += [
        "01,Other,01001,Bay,,01001001,01002001002,..,1,1",
        "1,Short,1001,Bay,X,1001001,1001001001,1,1,1",
    ]
    files = {
        "stations.txt": stations,
        "daily.csv": daily,
        "reports.csv": reports,
        "attributes.csv": attributes,
        "articles.1.tsv": [
            "item\tarticle_title\tarticle_offset\tlabel",
            "E0\tFord\t1",
            "E1\tFord\t3000000000\t Ford ",
            'E2\t"The ""Gap"""\t1234567890123456789\t',
        ],
        "articles.2.tsv": [
            "article_title\textra\titem",
            "Ford\tx\tE3",
            "Offsetless\t\tE4",
            "\t\tE5",
        ],
        "articles.3.tsv": [
            "article_title\tLabel\tline_id\textra\textra\t",
            "Clash\ta\tb\tc\td\te",
        ],
        "fact_sheets.1.json": [
            "{",
            ' "code": "AA", "b": null, "B": {"x": [1, 2.50, null]},',
            ' "\\u00e9": 1, "b": 2}',
        ],
        "fact_sheets.2.json": ['{"code": 7}'],
        "fact_sheets.3.json": ['{"code": "AA"} trailing'],
        "fact_sheets.4.json": ["[1, 2]"],
        "fact_sheets.5.json": ["{'code': 'AA'}"],
        "fact_sheets.6.json": ["{}", b"\xff"],
        "fact_sheets.7.json": ['{"code": "AA"}', ""],
        "fact_sheets.8.json": [""],
    }
    rows = _rows("line_id file_name line_no line", *_lines(files))
    for row in rows:
        line = row.pop("line")
        row.update(
            feed=row["file_name"].split(".")[0],
            line_bytes=line if isinstance(line, bytes) else line.encode(),
        )
    return rows


def lookup_lines() -> list[dict]:
    def make_country_line(
        iso: str, fips: str, languages: str, area: str = "1.5"
    ) -> str:
        return "\t".join(
            [
                iso,
                "ISO",
                "1",
                fips,
                "Name",
                "",
                area,
                r"\N",
                *[""] * 7,
                languages,
                "2",
                "",
                "",
            ]
        )

    def make_indicator_lines(file_name: str, *rows: tuple) -> list[str]:
        columns = list(schemas.LOOKUPS[file_name].columns)
        return [
            "\t".join(columns),
            *(
                "\t".join([country, *[value] * (len(columns) - 1)])
                for country, value in rows
            ),
        ]

    files = {
        "feature_codes.txt": [
            "P.PPL\ttown\t\\N",
            "P.PPL\tlater\t",
            "T.MT\t peak \t",
            "T.\tland\tx",
            ".MT\tbare\t",
            "T.HLL",
        ],
        "country_info.txt": [
            "#AA\tcomment",
            make_country_line("AA", "BAD", "en", area="n/a"),
            make_country_line("AA", "AX", "qa-AA,en-XX,zqc,en"),
            make_country_line("BB", r"\N", ""),
            make_country_line("CC", "CX", "zqc,en"),
            make_country_line("DD", "DX", "fr-DD"),
            make_country_line("AA", "AY", "en"),
        ],
        "language_codes.tsv": [
            "iso_639_3\tiso_639_2\tiso_639_1\tlanguagename",
            "enx\t\ten\tModern Modern Enish (1500-) (spoken) form",
            "zqc\t\t\tZiqic",
            "qax\t\tqa\tQaic",
            "qa-AA\t\tqq\tLater",
            "frx\t\tfr\t",
        ],
        "basic_indicators.tsv": make_indicator_lines(
            "basic_indicators.tsv",
            ("A", "n/a"),
            ("A", "1.2345"),
            ("B", ""),
            ("C", "1.2345"),
            ("D", "-0.0005"),
            ("", "1"),
        ),
        "macro_indicators.tsv": make_indicator_lines(
            "macro_indicators.tsv", *zip("ABCDAE", "123456"), ("", "1")
        ),
        "climate_legend.txt": ["x\tBad\tBad", "101\tVa\t Dry ", "101\tVb\tLater"],
        "biome_legend.txt": ["1\tForests & Woods", "2\t\\N"],
        "atlas_pages.csv": [
            "page,longitude,latitude",
            "1,-80,43",
            "1,0,0",
            ",-80,43",
            "2,-79,43",
            "3,5,5",
            "4,,",
        ],
        "atlas_extents.csv": [
            "longitude,latitude,x_min,x_max,y_min,y_max",
            "-80.0,43.0,-9100000,-8800000,5200000,5500000",
            "-80.00,43,0,1,0,1",
            "-79.0,43.0,-8950000,-8600000,5100000,5600000",
            "5,5,-8000000,-9100000,5100000,5600000",
        ],
        "glyphs.tsv": [
            "letter\tadvance\twkt",
            "A\t70\tPOLYGON((0 0,60 0,30 100,0 0),(25 20,35 20,30 40,25 20))",
            "A\t10\tPOLYGON((0 0,1 0,1 100,0 0))",
            "B\t60\tPOLYGON((0 0,50 0,50 100,0 100,0 0))",
            "T\t40\tPOLYGON((0 0,30 0,30 100,0 0))",
        ],
    }
    return _rows("line_id file_name line_no line_text", *_lines(files))
