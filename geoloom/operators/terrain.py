"""Terrain analysis on elevation rasters: hillshade and flow accumulation."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from geoloom.functions.sql import double
from geoloom.functions.text import nan_to_null
from geoloom.jvm import Kernel
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, lookup
from geoloom.session import (
    materialize,
    materialize_and_count,
    drop_materialized,
    get_shuffle_partitions,
)

BLOCK = 64

_BATCHES_KERNEL = Kernel("Batches")
_BLOCK_COLUMNS = ["_bx", "_by"]
# Maps each neighbour's (east, south) offset to the column that holds its value.
_NEIGHBOUR_COLUMNS = {
    (dx, dy): f"_at{dx + 1}{dy + 1}"
    for dx, dy in product((-1, 0, 1), repeat=2)
    if dx or dy
}


def hillshade(pixels: DataFrame, metres_per_pixel: float) -> DataFrame:
    """Return ``px``, ``py`` and ``shade`` (1 to 255), lit from the north-west at 45 degrees altitude (Horn 1981).

    A pixel is returned only if it and all eight of its neighbours have data.
    """

    def gradient_expr(east: int, south: int) -> str:
        weights = {
            name: (east * dx + south * dy) * (3 - abs(dx) - abs(dy))
            for (dx, dy), name in _NEIGHBOUR_COLUMNS.items()
        }
        weighted_sum = " + ".join(
            f"{weight} * {name}" for name, weight in weights.items()
        )
        return f"({weighted_sum}) / {double(8 * metres_per_pixel)}"

    slopes = _with_neighbours(pixels).selectExpr(
        "px", "py", f"{gradient_expr(1, 0)} AS east", f"{gradient_expr(0, -1)} AS north"
    )
    illumination_expr = (
        "(sqrt(0.5D) + (east - north) / 2) / sqrt(1 + east * east + north * north)"
    )
    shade_expr = (
        f"int(floor(1 + 254 * greatest(0, {illumination_expr}) + 0.5D)) AS shade"
    )
    return slopes.filter("east IS NOT NULL").selectExpr("px", "py", shade_expr)


def compute_flow_accumulation(pixels: DataFrame) -> DataFrame:
    """Add ``sink`` and ``accum`` (the number of pixels draining through it) to each pixel with data.

    Flow follows the steepest descent (D8), with ties broken by row and then column. Pits and flats are not filled.
    Each block is solved independently, and only *inlets*, the pixels that receive flow from another block, are traced
    across the raster. The blocks are then solved again with the inflow at their inlets.
    """
    descent_exprs = ", ".join(
        f"IF({name} < value, struct(({name} - value) / {double(math.hypot(dx, dy))}, {_offset_pixel_expr(dx, dy)} AS at), NULL)"
        for (dx, dy), name in _NEIGHBOUR_COLUMNS.items()
    )
    link_expr = f"struct({_offset_pixel_expr(0, 0)} AS pixel, coalesce(least({descent_exprs}).at, {_offset_pixel_expr(0, 0)}) AS next, value)"
    blocks = materialize(
        aggregate(
            _with_neighbours(pixels),
            _BLOCK_COLUMNS,
            f"collect_list({link_expr}) AS links",
        )
    )

    local_flow = _compute_block_flow(blocks, "slice(links, 1, 0)")
    is_on_edge = " OR ".join(
        f"pmod(pixel.p{axis}, {BLOCK}) IN (0, {BLOCK - 1})" for axis in "xy"
    )
    exits_block = "({} <> _bx OR {} <> _by)".format(*_block_index_exprs("target"))
    edge_pixels = local_flow.filter(is_on_edge).selectExpr(
        "pixel", "target", f"{exits_block} AS flows"
    )
    inflow_counts = aggregate(
        local_flow.filter(exits_block), ["target"], "count(*)"
    ).toDF("pixel", "accum")
    inlets = _propagate_downstream(inflow_counts.join(edge_pixels, "pixel"))

    block_inflows = inlets.selectExpr(
        *_block_index_exprs("pixel"), "struct(pixel, accum)"
    ).toDF(*_BLOCK_COLUMNS, "inflow")
    blocks_with_inflows = blocks.join(
        aggregate(block_inflows, _BLOCK_COLUMNS, "collect_list(inflow) AS inflows"),
        _BLOCK_COLUMNS,
        "left",
    )
    sinks = inlets.selectExpr("pixel AS target", "target AS sink")
    total_flow = _compute_block_flow(
        blocks_with_inflows, "coalesce(inflows, array())"
    ).join(sinks, "target", "left")
    return total_flow.selectExpr(
        "pixel.px", "pixel.py", "value", "coalesce(sink, target) AS sink", "accum"
    )


def _compute_block_flow(blocks: DataFrame, inflows_expr: str) -> DataFrame:
    """Return each ``pixel`` with its ``value``, ``accum`` and ``target`` (its sink or the first inlet downstream)."""
    flow = _BATCHES_KERNEL.call(
        "flow",
        "array<struct<target: struct<py: int, px: int>, accum: bigint>>",
        "links",
        inflows_expr,
    )
    exploded = blocks.select("*", posexplode(flow).alias("place", "outcome"))
    return exploded.selectExpr(
        *_BLOCK_COLUMNS,
        "links[place].pixel AS pixel",
        "links[place].value AS value",
        "outcome.*",
    )


def _propagate_downstream(inlets: DataFrame) -> DataFrame:
    """Return each inlet with its sink as ``target`` and its total inflow as ``accum``.

    Pointer jumping doubles the downstream hop on each pass, so the number of passes is logarithmic in the path length.
    ``flows`` is true while the target is another inlet.
    """
    state, active_count = materialize_and_count(inlets, "flows")
    while active_count:
        inflows = aggregate(state.filter("flows"), ["target"], "sum(accum)").toDF(
            "pixel", "inflow"
        )
        downstream_expr = "struct(target, flows) AS ahead"
        with_downstream = lookup(
            state,
            state,
            {"IF(flows, target, NULL)": "pixel"},
            downstream_expr,
            join=join_back,
        )
        next_state = with_downstream.join(inflows, "pixel", "left").selectExpr(
            "pixel",
            "coalesce(ahead.target, target) AS target",
            "ahead.flows IS TRUE AS flows",
            "accum + coalesce(inflow, 0) AS accum",
        )
        previous_state, (state, active_count) = state, materialize_and_count(
            next_state, "flows"
        )
        drop_materialized(previous_state)
    return state


def _block_index_exprs(pixel_column: str) -> list[str]:
    return [f"floor({pixel_column}.p{axis} / {BLOCK})" for axis in "xy"]


def _offset_pixel_expr(dx: int, dy: int) -> str:
    return f"struct(py + {dy} AS py, px + {dx} AS px)"


def _with_neighbours(pixels: DataFrame) -> DataFrame:
    """Return pixels with data and their neighbours' values (_NEIGHBOUR_COLUMNS), shuffling once into overlapping blocks."""
    block_exprs = (
        f"explode(sequence(floor((p{axis} - 1) / {BLOCK}), floor((p{axis} + 1) / {BLOCK}))) AS _b{axis}"
        for axis in "xy"
    )
    block_pixels = pixels.filter(f"{nan_to_null('value')} IS NOT NULL").selectExpr(
        "px", "py", "value", *block_exprs
    )
    neighbour_values = (
        block_pixels.repartition(get_shuffle_partitions(pixels), "_bx", "_by")
        .selectExpr(
            "*", "explode(array(-1, 0, 1)) AS _dx", "explode(array(-1, 0, 1)) AS _dy"
        )
        .selectExpr("* EXCEPT (px, py)", "px - _dx AS px", "py - _dy AS py")
        .filter(f"floor(px / {BLOCK}) = _bx AND floor(py / {BLOCK}) = _by")
    )
    columns_by_offset = {(0, 0): "value"} | _NEIGHBOUR_COLUMNS
    pivot_exprs = (
        f"max(IF(_dx = {dx} AND _dy = {dy}, value, NULL)) AS {name}"
        for (dx, dy), name in columns_by_offset.items()
    )
    return aggregate(neighbour_values, ["_bx", "_by", "px", "py"], *pivot_exprs).filter(
        "value IS NOT NULL"
    )
