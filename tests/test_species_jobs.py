import math
from functools import cache

import numpy as np
import pytest

from geoloom.plans import species
from tests import shapes
from tests.world import collect, fields, nearest


@cache
def nearest_contour(world, at):
    return nearest(shapes.point(*at), world.valid("contour"))


def test_occurrence_import_rejects_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 'one' AS gbifid").write.parquet(
        str(tmp_path / "occurrences.parquet")
    )
    with pytest.raises(ValueError, match="gbifid"):
        species.occurrence_import(spark, str(tmp_path))
