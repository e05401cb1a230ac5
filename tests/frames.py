"""Helpers that build small DataFrames and random geometries for operator tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests import shapes


def make_dataframe(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def layer(
    spark: SparkSession, geometries: list, key: str = "id", **columns
) -> DataFrame:
    """Build a geometry DataFrame from shapes or WKT strings, with sequential IDs starting at 0."""
    wkbs = [
        shapes.to_wkb(shapes.from_wkt(shape) if isinstance(shape, str) else shape)
        for shape in geometries
    ]
    df = make_dataframe(
        spark,
        **{key: np.arange(len(geometries))},
        **columns,
        geom=pa.array(wkbs, pa.binary())
    )
    return df.selectExpr("*", "geo_bounds(geom) AS bbox")


def points(spark: SparkSession, positions, key: str = "id", **columns) -> DataFrame:
    x, y = np.reshape(np.array(positions, float), (-1, 2)).T.copy()
    return make_dataframe(spark, **{key: np.arange(len(x))}, **columns, x=x, y=y)


def make_skewed_positions(count: int, seed: int) -> np.ndarray:
    """Generate points in equal thirds: uniform, densely clustered, and on an integer grid with duplicates."""
    rng = np.random.default_rng(seed)
    sample_shape = (count // 3, 2)
    return np.vstack(
        [
            rng.uniform(-50, 50, sample_shape),
            rng.normal(3, 0.02, sample_shape),
            rng.integers(-4, 5, sample_shape),
        ]
    )


def make_mixed_shapes(
    count: int, seed: int, geometry_types=("point", "line", "box", "triangle")
) -> list[shapes.Shape]:
    """Generate random geometries whose sizes span four orders of magnitude."""
    rng, geometries = np.random.default_rng(seed), []
    for x, y in make_skewed_positions(count, seed):
        size = 2.0 ** rng.choice(
            [-8, -6, -3, 0, 0, 1, 5], p=[0.3, 0.25, 0.15, 0.1, 0.1, 0.08, 0.02]
        )
        vertices = [(x, y), *((x, y) + size * rng.uniform(-1, 1, (2, 2)))]
        geometry_by_type = {
            "point": shapes.point(x, y),
            "line": shapes.line(*vertices),
            "box": shapes.box(x, y, x + size, y + size),
            "triangle": shapes.polygon(*vertices),
        }
        geometries.append(geometry_by_type[rng.choice(geometry_types)])
    return geometries


def make_irregular_ring(num_vertices: int, radius: float, seed: int) -> np.ndarray:
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    radii = radius * np.random.default_rng(seed).uniform(0.97, 1, num_vertices)
    return shapes.polygon(*zip(radii * np.cos(angles), radii * np.sin(angles))).vertices


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
