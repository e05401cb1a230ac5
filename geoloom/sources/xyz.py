"""Import rasters from unordered 'x y value' lines, inferring each grid from the coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import register
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import evaluate_once, quote
from geoloom.functions.text import nan_to_null
from geoloom.operators.lattices import infer_grids, snap_to_pixels
from geoloom.operators.layers import require_same_srid, get_srid
from geoloom.operators.rasters import (
    CHUNK_SIZE,
    GRID_COLUMNS,
    assemble_strips,
    pack_pixels,
    join_zones_to_pixels,
    with_chunk,
)
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, first_per_key, union_all
from geoloom.session import (
    run_concurrently,
    materialize,
    materialize_and_count,
    drop_materialized,
)
from geoloom.sources.store import Store
from geoloom.sources.text import decode, scan_lines

_PIXEL_KEYS = ["px", "py", "raster"]
_CHUNK_KEYS = ["py", "_chunk", "raster"]
_SEPARATOR_PATTERN = quote(r"\s*[,;]\s*|\s+")
_NONSTANDARD_SEPARATORS = ("  ", *",;\t\n\v\f\r")


def import_xyz_rasters(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    srid: int = WGS84_SRID,
    zones: DataFrame | None = None,
    tolerance: float = 0.01,
    equality_tolerance: float = 1e-9,
) -> DataFrame:
    """Import the XYZ files under a folder. The raster name is a file's relative path up to the first dot or slash.

    Fields are delimited by whitespace, commas or semicolons. Each raster's grid comes from :func:`infer_grids`, which
    documents the two tolerances. Overwrites ``rasters`` (strips, grid and ``srid``, partitioned by raster) and
    ``raster_rejects`` (file name and raw bytes of each line rejected as 'unparsable', 'off the grid', 'no grid' or
    'repeated'). Duplicate lines for a pixel are resolved by keeping the one with the minimum value.

    Returns the accepted lines: ``raster``, ``x``, ``y``, ``value``, ``px``, ``py``, the grid columns and the raster's
    ``n_rejected``. Given a ``zones`` layer with a ``fid``, also adds the minimum ``zone_fid`` intersecting each pixel
    and writes ``n_pixels`` and ``mean_value`` per raster and zone to ``raster_zones``.
    """
    if zones is not None:
        require_same_srid(get_srid(zones), srid)
    store = Store(register(spark), output)
    lines = materialize(_parse_xyz_lines(scan_lines(spark, folder)))
    points = lines.filter("is_parsed").drop("is_parsed")
    grids = materialize(
        infer_grids(
            points.select("raster", "x", "y"), ["raster"], tolerance, equality_tolerance
        )
    )
    snapped = snap_to_pixels(join_back(points, grids, ["raster"]), tolerance)
    pixels, duplicates = _deduplicate_pixels(
        snapped.filter("px IS NOT NULL").drop(*GRID_COLUMNS)
    )
    chunks = materialize(pack_pixels(pixels, ["raster"], ["x", "y"], scattered=True))

    rejects_by_reason = {
        "'unparsable'": lines.filter("NOT is_parsed"),
        "IF(origin_x IS NULL, 'no grid', 'off the grid')": snapped.filter("px IS NULL"),
        "'repeated'": duplicates,
    }
    reject_columns = ("raster", "file_name", "line_bytes")
    rejects = [
        df.selectExpr(*reject_columns, f"{reason_expr} AS problem")
        for reason_expr, df in rejects_by_reason.items()
    ]
    strips = join_back(
        assemble_strips(chunks, ["raster"]), grids, ["raster"], sample_from=chunks
    ).selectExpr("raster", *GRID_COLUMNS, "py", "px0", "cells", f"{srid} AS srid")
    strips, rejects = run_concurrently(
        spark,
        lambda: store.write("rasters", strips, ["raster"]),
        lambda: store.write("raster_rejects", union_all(*rejects)),
    )
    drop_materialized(lines)
    columns = ["x", "y", "value", "raster", *GRID_COLUMNS, "px", "py"]
    if zones is not None:
        chunks = _with_zones(chunks, strips, zones, store)
        columns = [
            "raster",
            "px",
            "py",
            "x",
            "y",
            "value",
            *GRID_COLUMNS,
            f"_zones[pmod(px, {CHUNK_SIZE})] AS zone_fid",
        ]
    reject_counts = materialize(
        aggregate(rejects, ["raster"], "count(*) AS n_rejected")
    )
    enriched_chunks = join_back(
        join_back(chunks, grids, ["raster"]), reject_counts, ["raster"]
    )
    return enriched_chunks.selectExpr("*", "inline(_pixels)").selectExpr(
        *columns, "coalesce(n_rejected, 0L) AS n_rejected"
    )


def _parse_xyz_lines(lines: DataFrame) -> DataFrame:
    decoded = lines.selectExpr(
        "file_name", "line_bytes", f"btrim({decode('line_bytes')}, ' \t') AS text"
    )
    # Splitting on a single character is several times faster than splitting on a regex.
    needs_regex = " OR ".join(
        f"contains(text, {quote(separator)})" for separator in _NONSTANDARD_SEPARATORS
    )
    fields_expr = (
        f"IF({needs_regex}, split(text, {_SEPARATOR_PATTERN}), split(text, ' '))"
    )
    cast_exprs = (
        f"try_cast(get(fields, {i}) AS double) AS {name}"
        for i, name in enumerate(("x", "y", "value"))
    )
    typed = decoded.selectExpr(
        "file_name", "line_bytes", evaluate_once(fields_expr, "fields")
    ).selectExpr("*", *cast_exprs)
    name_suffix_expr = (
        "substring_index(substring_index(substring(file_name, 2), '.', 1), '/', 1)"
    )
    return typed.selectExpr(
        "* EXCEPT (fields)",
        "monotonically_increasing_id() AS line_id",
        f"concat(left(file_name, 1), {name_suffix_expr}) AS raster",
        "(size(fields) = 3 AND abs(x) + abs(y) < double('Infinity') AND value IS NOT NULL) IS TRUE AS is_parsed",
    )


def _deduplicate_pixels(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated pixels and the dropped duplicate lines.

    Dropped lines are found by an anti join on ``line_id``, so no single task collects all of a pixel's lines.
    Only chunks with more lines than pixels are deduplicated.
    """
    duplicate_counts = aggregate(
        with_chunk(lines), _CHUNK_KEYS, "count(*) - bit_count(bit_or(_bit)) AS _surplus"
    )
    duplicate_counts, n_affected_chunks = materialize_and_count(
        duplicate_counts.filter("_surplus > 0")
    )
    if not n_affected_chunks:
        return lines, lines.limit(0)
    flagged = join_back(with_chunk(lines), duplicate_counts, _CHUNK_KEYS)
    candidates = materialize(flagged.filter("_surplus IS NOT NULL"))
    deduplicated = first_per_key(
        candidates, _PIXEL_KEYS, "value, file_name, line_bytes, line_id"
    )
    deduplicated = materialize(
        deduplicated.select(*_PIXEL_KEYS, "x", "y", "value", "line_id")
    )
    pixels = union_all(
        flagged.filter("_surplus IS NULL").select(deduplicated.columns), deduplicated
    )
    return pixels, candidates.join(
        deduplicated.select("line_id"), "line_id", "left_anti"
    )


def _with_zones(
    chunks: DataFrame, strips: DataFrame, zones: DataFrame, store: Store
) -> DataFrame:
    """Write zonal statistics and add ``_zones``, the minimum zone fid for each pixel offset in a chunk."""
    zone_pixels = with_chunk(
        join_zones_to_pixels(
            zones.selectExpr("fid AS zone_fid", "geom", "bbox"), strips
        )
    )
    partial_aggs = (
        f"count({nan_to_null('value')}) AS _n",
        f"sum({nan_to_null('value')}) AS _sum",
        "bit_or(_bit) AS _mask",
    )
    chunk_stats = materialize(
        aggregate(zone_pixels, [*_CHUNK_KEYS, "zone_fid"], *partial_aggs)
    )
    final_aggs = ("sum(_n) AS n_pixels", "try_divide(sum(_sum), sum(_n)) AS mean_value")
    store.write(
        "raster_zones", aggregate(chunk_stats, ["raster", "zone_fid"], *final_aggs)
    )
    masks = aggregate(chunk_stats, [*_CHUNK_KEYS, "_mask"], "min(zone_fid) AS zone_fid")
    chunk_masks = aggregate(
        masks, _CHUNK_KEYS, "collect_list(struct(_mask, zone_fid)) AS _masks"
    )
    min_fid_expr = "array_min(transform(_masks, _zone -> IF(bit_get(_zone._mask, _k) = 1, _zone.zone_fid, NULL)))"
    chunk_zones = chunk_masks.selectExpr(
        *_CHUNK_KEYS,
        f"transform(sequence(0, {CHUNK_SIZE - 1}), _k -> {min_fid_expr}) AS _zones",
    )
    return chunks.join(chunk_zones.hint("merge"), _CHUNK_KEYS, "left")
