import numpy as np
import pandas as pd
import pytest
from foldwise.plans.houses import preparation, table
from tests import brute_force, made_up_tables
from tests.brute_force import rmse
from tests.support import read_parquet_output

# Reference definition of the house feature encoding, independent of the production code.
DWELLING_CODES = (20, 30, 40, 45, 50, 60, 70, 75, 80, 85, 90, 120, 150, 160, 180, 190)
QUALITY_COLUMNS = "bsmt_cond bsmt_qual exter_cond exter_qual fireplace_qu garage_cond garage_qual kitchen_qual pool_qc".split()
ORDINAL_LEVELS = dict.fromkeys(QUALITY_COLUMNS, "NA Po Fa TA Gd Ex") | {
    "alley": "NA Grvl Pave",
    "lot_shape": "IR3 IR2 IR1 Reg",
    "lot_config": "Inside Corner CulDSac FR2 FR3",
    "bldg_type": "1Fam 2fmCon Duplex TwnhsE Twnhs",
    "roof_style": "Flat Gable Gambrel Hip Mansard Shed",
    "foundation": "BrkTil CBlock PConc Slab Stone Wood",
}
REQUIRED_COLUMNS = (
    "lot_shape lot_config bldg_type roof_style foundation exter_qual exter_cond".split()
)
NOMINAL_COLUMNS = """
    land_contour neighborhood condition1 house_style mas_vnr_type kitchen_qual functional sale_type ms_zoning
    bsmt_exposure garage_type garage_finish fence sale_condition
""".split()
MODE_IMPUTED_COLUMNS = "kitchen_qual functional sale_type ms_zoning bsmt_exposure bsmt_qual bsmt_cond".split()
NON_FEATURE_COLUMNS = """
    id sale_price ms_sub_class three_ssn_porch bsmt_fin_sf2 bsmt_half_bath misc_val yr_sold mo_sold year_remod_add
""".split()


def encode(houses: pd.DataFrame, train_mask: np.ndarray) -> pd.DataFrame:
    categorical = (
        houses[list({*ORDINAL_LEVELS, *NOMINAL_COLUMNS})]
        .astype("string")
        .replace(["", "NA"], pd.NA)
    )
    for name in categorical:
        fill_value = "None" if name == "mas_vnr_type" else "NA"
        categorical[name] = categorical[name].fillna(
            categorical[name][train_mask].mode()[0]
            if name in MODE_IMPUTED_COLUMNS
            else fill_value
        )
    numeric = houses.select_dtypes("number").drop(columns=NON_FEATURE_COLUMNS)
    numeric["sold_months"] = (houses.yr_sold - 2006) * 12 + houses.mo_sold - 1
    numeric["remodeled_ago"] = (
        houses.year_remod_add[train_mask].max() - houses.year_remod_add
    )
    ordinal = pd.DataFrame(
        {
            name: categorical[name].map(levels.split().index)
            for name, levels in ORDINAL_LEVELS.items()
        }
    )
    one_hot = {
        f"ms_sub_class={code}": houses.ms_sub_class == code for code in DWELLING_CODES
    }
    one_hot |= {
        f"{name}={value}": categorical[name] == value
        for name in NOMINAL_COLUMNS
        for value in set(categorical[name][train_mask])
    }
    unscaled_columns = ["exter_qual", "exter_cond"]
    scaled = brute_force.impute_and_standardize(
        numeric.join(ordinal.drop(columns=unscaled_columns)), train_mask
    )
    return pd.concat(
        [scaled, ordinal[unscaled_columns], pd.DataFrame(one_hot)], axis=1
    ).astype(float)


def test_each_validation_rule_in_isolation(spark, tmp_path):
    valid_row = {
        "ms_sub_class": 190,
        "mo_sold": 12,
        "yr_sold": 1900,
        "sale_price": -1.0,
    }
    valid_row |= {name: levels.split()[-1] for name, levels in ORDINAL_LEVELS.items()}
    cases = [
        *(
            ("ms_sub_class", *case)
            for case in [(None, "missing"), (25, "unknown"), (20, None)]
        ),
        *(
            ("mo_sold", *case)
            for case in [(None, "missing"), (0, "unknown"), (13, "unknown"), (1, None)]
        ),
        *(
            ("sale_price", *case)
            for case in [(None, "missing"), (np.nan, "missing"), (-np.inf, "unknown")]
        ),
        ("yr_sold", None, "missing"),
        ("neighborhood", "anything", None),
        *(
            (name, missing_value, "missing" if name in REQUIRED_COLUMNS else None)
            for name in ORDINAL_LEVELS
            for missing_value in (None, "", "NA")
        ),
        *(
            (name, corrupt(valid_row[name]), "unknown")
            for name in ORDINAL_LEVELS
            for corrupt in (str.lower, "{} ".format)
        ),
    ]
    houses = [
        valid_row | {"id": i, name: value} for i, (name, value, _) in enumerate(cases)
    ]
    for source_table in (table.HOUSES, table.NEW_HOUSES):
        made_up_tables.write(tmp_path, source_table, houses)
    assert sorted(
        map(tuple, preparation.validation(spark, str(tmp_path)).collect())
    ) == [
        (is_new, i, name, reason)
        for is_new in (False, True)
        for i, (name, _, reason) in enumerate(cases)
        if reason and not (is_new and name == "sale_price")
    ]


def read_best_candidates(output_dir):
    return set(read_parquet_output(output_dir, "scores").query("is_best").candidate)
