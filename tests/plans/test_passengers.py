from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwise.plans.passengers import preparation
from foldwise.plans.passengers.table import PASSENGERS
from tests import brute_force, made_up_tables


def reference_margins(
    df: pd.DataFrame, train_mask: pd.Series, degree: int, reg_strength: float
) -> tuple[np.ndarray, int]:
    pclass_one_hot = [
        df.pclass == value for value in sorted(set(df.pclass[train_mask]))
    ]
    base_features = np.array(
        [df.sex, df.age, *pclass_one_hot, df.fare, df.sib_sp, df.parch], float
    )
    x = np.array(
        [
            np.prod(factors, axis=0)
            for size in range(1, degree + 1)
            for factors in combinations(base_features, size)
        ]
    ).T
    x = x[:, np.ptp(x[train_mask], axis=0) > 0]
    x = (x - x[train_mask].mean(axis=0)) / x[train_mask].std(axis=0)
    weights, intercept = brute_force.logistic(
        x[train_mask], df.survived[train_mask].to_numpy(), reg_strength
    )
    return x @ weights + intercept, x.shape[1]


def reference_losses(df: pd.DataFrame, degree: int, reg_strength: float) -> list[float]:
    margins, _ = reference_margins(df, df.split == "train", degree, reg_strength)
    return [
        brute_force.log_loss(df.survived[df.split == s], margins[df.split == s])
        for s in ("train", "validation")
    ]


def test_each_parsing_rule_in_isolation(spark, tmp_path):
    raw_row = dict(
        survived="0",
        pclass="3",
        sex="male",
        age="2.5",
        sib_sp="1",
        parch="2",
        fare="7",
        embarked="S",
    )
    parsed_row = dict(
        survived=0,
        pclass=3,
        sex=-1,
        age=2.5,
        sib_sp=1,
        parch=2,
        fare=7.0,
        embarked=3,
        bad_column=None,
    )
    valid_inputs = {
        "survived": {"-0": 0, "2": 1},
        "pclass": {" +040 ": 40, "-999999999": -999_999_999},
        "sex": {"Male": 1, None: 1},
        "age": {"": 40, None: 40, " -1.50": -1.5},
        "fare": {"": 15, None: 15},
        "embarked": {"C": 1, "Q": 2, "": 2, None: 2},
    }
    invalid_inputs = {
        "survived": [None, "", "yes"],
        "pclass": ["3rd", "1.0", "1234567890", "\t3", "3\n", "\u0663"],
        "age": [" ", "1.", ".5", "1e3", "nan"],
        "sib_sp": [None],
        "parch": ["+"],
        "fare": ["7,25"],
        "embarked": ["s", "S "],
    }
    cases = [
        ({name: text}, parsed_row | {name: value})
        for name, inputs in valid_inputs.items()
        for text, value in inputs.items()
    ]
    error_cases = [
        ({name: text}, name)
        for name, inputs in invalid_inputs.items()
        for text in inputs
    ]
    error_cases.append(({"fare": "x", "age": "x", "embarked": "x"}, "age"))
    cases += [
        (override, dict.fromkeys(parsed_row) | {"bad_column": name})
        for override, name in error_cases
    ]
    keys = [{"passenger_id": f"{i:03}"} for i in range(len(cases))]
    made_up_tables.write(
        tmp_path,
        PASSENGERS,
        [raw_row | key | override for key, (override, _) in zip(keys, cases)] * 2,
    )
    result = (
        preparation.typed_ingest(spark, str(tmp_path))
        .toArrow()
        .sort_by("passenger_id")
        .to_pylist()
    )
    assert result == [key | expected for key, (_, expected) in zip(keys, cases)]
