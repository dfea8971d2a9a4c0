import numpy as np
import pytest

from foldwise.plans.points import classifiers
from foldwise.plans.points.table import POINTS
from tests import made_up_tables


def test_knn_prediction_is_null_without_neighbors(spark, tmp_path):
    made_up_tables.write(
        tmp_path,
        POINTS,
        [{"id": 1, "features": [0, 0], "label": 1}, {"id": 2, "label": 0}],
    )
    assert classifiers.knn_classify(spark, str(tmp_path)).collect() == [
        (1, 1, None, None, None)
    ]
