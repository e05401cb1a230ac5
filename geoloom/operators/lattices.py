"""Infer a regular grid from unordered points, using frequency counts to tolerate missing points and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions.sql import double, evaluate_once
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, first_per_key, join_groups, union_all
from geoloom.session import materialize

PHASE_BINS = 1_000
POINTS_PER_STRETCH = 1_000_000
SAMPLES_PER_BUCKET = 1_000
MAX_BUCKETS = 10_000
MAX_PIXELS_ACROSS = 2**30
ROUNDING_TOLERANCE = 1e-7


def infer_grids(
    points: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.01,
    gap_tolerance: float = 1e-9,
) -> DataFrame:
    """Infer ``origin_x``, ``origin_y``, ``pixel_width`` and ``pixel_height`` per group of materialized ``x, y`` points.

    The width is the most frequent gap between neighbours with equal y, and the height likewise with equal x. Gaps
    within ``gap_tolerance`` of each other are counted together and averaged; ties go to the smallest gap. The grid
    offset is chosen, at a resolution of 1 / PHASE_BINS pixels, to maximize the number of points within ``tolerance``
    pixels of a pixel centre. The origin is the north-west corner of those pixels' bounding box. Groups without a gap
    along both axes are omitted.
    """
    pixel_sizes = materialize(
        _infer_pixel_sizes(_compute_neighbour_gaps(points, by), by, gap_tolerance)
    )
    lattices = materialize(
        join_groups(
            pixel_sizes,
            _estimate_phase_offsets(
                join_back(points, pixel_sizes, by, "inner"), by, tolerance
            ),
            by,
        )
    )
    initial_grids = lattices.selectExpr(
        *by,
        "_anchor_x + (_phase_x - 0.5D) * pixel_width AS origin_x",
        "_anchor_y + (_phase_y + 0.5D) * pixel_height AS origin_y",
        "pixel_width",
        "pixel_height",
    )
    snapped_points = snap_to_pixels(
        join_back(points, initial_grids, by, "inner"), tolerance
    ).filter("px IS NOT NULL")
    corners = aggregate(
        snapped_points, initial_grids.columns, "min(px) AS _west", "min(py) AS _north"
    )
    origin_exprs = (
        "origin_x + _west * pixel_width AS origin_x",
        "origin_y - _north * pixel_height AS origin_y",
    )
    return corners.selectExpr(*by, *origin_exprs, "pixel_width", "pixel_height")


def snap_to_pixels(points: DataFrame, tolerance: float) -> DataFrame:
    """Add ``px`` and ``py`` to points that have grid columns. Both are null unless the point is near a pixel centre."""
    pixel_exprs = {
        "px": "((x - origin_x) / pixel_width - 0.5D)",
        "py": "((origin_y - y) / pixel_height - 0.5D)",
    }
    is_near_centre = " AND ".join(
        f"abs({expr} - rint({expr})) <= {double(tolerance + ROUNDING_TOLERANCE)} AND abs({expr}) < {MAX_PIXELS_ACROSS}"
        for expr in pixel_exprs.values()
    )
    return points.selectExpr(
        "*",
        *(
            f"IF({is_near_centre}, int(rint({expr})), NULL) AS {name}"
            for name, expr in pixel_exprs.items()
        ),
    )


def _compute_neighbour_gaps(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each ``_gap`` between consecutive distinct coordinates per ``_axis``, with its end coordinate ``_at``.

    Each scan line is collected into a set keyed by a 64-bit hash, which deduplicates coordinates before the shuffle.
    Very long scan lines are split into range buckets and sorted across tasks. A window over one row per bucket
    computes the gaps between buckets.
    """
    line_keys = ["_line", "_axis", *by]
    bucket_keys = ["_line", "_axis", *by, "_stretch"]
    scan_lines = join_back(
        _explode_to_scan_lines(points, by),
        materialize(_estimate_bucket_widths(points, by)),
        line_keys,
    )
    bucketed = scan_lines.selectExpr("*", "rint(try_divide(_at, _span)) AS _stretch")
    # A single numeric key lets Spark use radix sort.
    keyed = bucketed.selectExpr(
        "*",
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in bucket_keys)}) AS _key",
    )
    collected = aggregate(
        keyed,
        ["_key"],
        *(f"first({name}) AS {name}" for name in bucket_keys),
        "collect_set(_at) AS _all",
    )
    sorted_buckets = collected.selectExpr(
        *bucket_keys, evaluate_once("sort_array(_all)", "_sorted")
    )
    neighbour_pairs = "arrays_zip(slice(_sorted, 1, size(_sorted) - 1), slice(_sorted, 2, size(_sorted) - 1))"
    within_bucket_pairs = sorted_buckets.selectExpr(
        *bucket_keys, f"inline({neighbour_pairs}) AS (_before, _at)"
    )
    long_lines = bucketed.filter("_span IS NOT NULL")
    bucket_bounds = aggregate(
        long_lines, bucket_keys, "min(_at) AS _at", "max(_at) AS _last"
    )
    previous_end_expr = (
        f"lag(_last) OVER (PARTITION BY {', '.join(line_keys)} ORDER BY _at) AS _before"
    )
    cross_bucket_pairs = bucket_bounds.selectExpr("* EXCEPT (_last)", previous_end_expr)
    return union_all(within_bucket_pairs, cross_bucket_pairs).selectExpr(
        "* EXCEPT (_before)", "_at - _before AS _gap"
    )


def _explode_to_scan_lines(points: DataFrame, by: Sequence[str]) -> DataFrame:
    return points.selectExpr(
        *by, "explode(array('x', 'y')) AS _axis", "x", "y"
    ).selectExpr(
        *by, "_axis", "IF(_axis = 'x', y, x) AS _line", "IF(_axis = 'x', x, y) AS _at"
    )


def _estimate_bucket_widths(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the bucket width of each very long scan line, using sampled percentiles for robustness to outliers."""
    sample_modulus = max(POINTS_PER_STRETCH // SAMPLES_PER_BUCKET, 1)
    sample = (
        points.filter(f"pmod(xxhash64(x, y), {sample_modulus}) = 0")
        .select(*by, "x", "y")
        .distinct()
    )
    line_stats = aggregate(
        _explode_to_scan_lines(sample, by),
        ["_line", "_axis", *by],
        f"least(ceil(count(*) * {sample_modulus} / {POINTS_PER_STRETCH}), {MAX_BUCKETS}) AS _stretches",
        "percentile_approx(_at, array(0.1, 0.9), 100) AS _ends",
    )
    width_expr = "(_ends[1] - _ends[0]) / _stretches AS _span"
    return line_stats.filter("_stretches > 1").selectExpr(
        "_line", "_axis", *by, width_expr
    )


def _infer_pixel_sizes(
    gaps: DataFrame, by: Sequence[str], gap_tolerance: float
) -> DataFrame:
    """Infer the pixel width and height, each with an anchor coordinate where that gap occurs.

    Each window partition contains only nearly equal gaps.
    """
    axis_keys = [*by, "_axis"]
    tolerance_expr = double(gap_tolerance)
    gap_counts = aggregate(
        gaps.filter(f"_gap > {tolerance_expr}"),
        [*axis_keys, "_gap"],
        "count(*) AS _n",
        "min(_at) AS _anchor",
    )

    # Replicate each gap into the previous bucket, which may hold smaller gaps within the tolerance.
    bucket = f"rint(_gap / {tolerance_expr} / 2)"
    replicated = gap_counts.selectExpr(
        "*",
        f"posexplode(array_distinct(array({bucket}, {bucket} - 1))) AS (_visit, _bucket)",
    )

    def sum_within_tolerance(value: str) -> str:
        window_spec = f"PARTITION BY {', '.join(axis_keys)}, _bucket ORDER BY _gap"
        running_sum = (
            f"sum({value}) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING"
        )
        return f"{running_sum} AND {tolerance_expr} FOLLOWING) - {running_sum} AND CURRENT ROW) + {value}"

    gap_totals = replicated.selectExpr(
        "*",
        f"{sum_within_tolerance('_n')} AS _support",
        f"{sum_within_tolerance('_n * _gap')} AS _total",
    )
    modal_gaps = first_per_key(
        gap_totals.filter("_visit = 0"), axis_keys, "_support DESC, _gap"
    )
    measures = (
        f"max(IF(_axis = '{axis}', {value}, NULL)) AS {name}"
        for axis, size_column in (("x", "pixel_width"), ("y", "pixel_height"))
        for value, name in (
            ("_total / _support", size_column),
            ("_anchor", f"_anchor_{axis}"),
        )
    )
    return aggregate(modal_gaps, by, *measures).filter(
        "pixel_width IS NOT NULL AND pixel_height IS NOT NULL"
    )


def _estimate_phase_offsets(
    points: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate the offset, in pixels, from the anchors to the best-fitting pixel centres.

    Coordinates are reduced modulo the pixel size and binned into a 2D histogram. A square window twice as wide as the
    tolerance slides over the bins, one axis at a time. The centre is the mean of the window with the highest count,
    clamped so that all of its points stay within the tolerance.
    """
    for axis, size_column in (("x", "pixel_width"), ("y", "pixel_height")):
        offset_expr = f"pmod(({axis} - _anchor_{axis}) / {size_column} * {PHASE_BINS}, {PHASE_BINS})"
        points = points.selectExpr(
            "*",
            f"{offset_expr} AS _in_{axis}",
            f"int(nanvl({offset_expr}, 0)) AS _bin_{axis}",
        )
    bin_keys = [*by, "_bin_x", "_bin_y"]
    agg_specs = [(agg, axis) for agg in ("min", "max", "sum") for axis in "xy"]
    measures = (
        f"{agg}(_in_{axis} - _bin_{axis}) AS _{agg}_{axis}" for agg, axis in agg_specs
    )
    window_stats = aggregate(points, bin_keys, "count(*) AS _n", *measures)
    for slide_axis in "xy":
        steps = window_stats.selectExpr(
            "*",
            f"explode(sequence(0, {max(int(2 * tolerance * PHASE_BINS), 1) - 1})) AS _step",
        )
        shifted = steps.selectExpr(
            f"* EXCEPT (_bin_{slide_axis})",
            f"pmod(_bin_{slide_axis} - _step, {PHASE_BINS}) AS _bin_{slide_axis}",
        )
        adjustments = {
            ("min", slide_axis): "_step",
            ("max", slide_axis): "_step",
            ("sum", slide_axis): "_n * _step",
        }
        measures = (
            f"{agg}(_{agg}_{axis} + {adjustments.get((agg, axis), 0)}) AS _{agg}_{axis}"
            for agg, axis in agg_specs
        )
        window_stats = aggregate(shifted, bin_keys, "sum(_n) AS _n", *measures)
    tolerance_bins = double(tolerance * PHASE_BINS)
    centre_template = (
        "(_bin_{0} + least(greatest(_sum_{0} / _n, _max_{0} - {1}), _min_{0} + {1}))"
    )
    phase_exprs = (
        f"{centre_template.format(axis, tolerance_bins)} / {PHASE_BINS} AS _phase_{axis}"
        for axis in "xy"
    )
    return first_per_key(
        window_stats, by, "_n DESC, _bin_x DESC, _bin_y DESC"
    ).selectExpr(*by, *phase_exprs)
