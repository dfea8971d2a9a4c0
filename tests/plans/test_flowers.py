import numpy as np
import pytest

from foldwise.plans.flowers import boundary
from foldwise.plans.flowers.table import FLOWERS
from tests import made_up_tables


def test_constant_petal_features_yield_null_decision_boundary(spark, tmp_path):
    made_up_tables.write(
        tmp_path,
        FLOWERS,
        [{"id": i, "features": [i, 1, 0.1, 0.7], "label": i} for i in range(3)],
    )
    assert {
        row.x1 for row in boundary.boundary_job(spark, str(tmp_path)).collect()
    } == {None}
    assert {
        row.distance
        for row in boundary.boundary_distances(spark, str(tmp_path)).collect()
    } == {None}
