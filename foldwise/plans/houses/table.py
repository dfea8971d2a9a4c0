"""Schema, validation rules and feature encoding for house sales."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.columns import (
    MOST_FREQUENT,
    CategoricalFeature,
    ColumnEncoder,
    NumericFeature,
    OrdinalFeature,
)
from foldwise.functions import sql
from foldwise.operators.splits import assign_contiguous_folds, random_split
from foldwise.runtime import ensure_parallelism
from foldwise.sources.tables import Table

NUMERIC_COLUMNS = """
    ms_sub_class lot_frontage lot_area overall_qual overall_cond year_built year_remod_add mas_vnr_area
    bsmt_fin_sf1 bsmt_fin_sf2 bsmt_unf_sf total_bsmt_sf first_flr_sf second_flr_sf low_qual_fin_sf
    gr_liv_area bsmt_full_bath bsmt_half_bath full_bath half_bath bedroom_abv_gr kitchen_abv_gr
    tot_rms_abv_grd fireplaces garage_yr_blt garage_cars garage_area wood_deck_sf open_porch_sf
    enclosed_porch three_ssn_porch screen_porch pool_area misc_val mo_sold yr_sold
""".split()
DOUBLE_COLUMNS = ("lot_frontage", "mas_vnr_area", "garage_yr_blt")
STRING_COLUMNS = """
    alley bldg_type bsmt_cond bsmt_exposure bsmt_qual central_air condition1 exter_cond exter_qual fence
    fireplace_qu foundation functional garage_cond garage_finish garage_qual garage_type house_style
    kitchen_qual land_contour lot_config lot_shape mas_vnr_type ms_zoning neighborhood pool_qc roof_style
    sale_condition sale_type street
""".split()

HOUSES = Table(
    "houses",
    {"id": "bigint"}
    | {name: "double" if name in DOUBLE_COLUMNS else "int" for name in NUMERIC_COLUMNS}
    | dict.fromkeys(STRING_COLUMNS, "string")
    | {"sale_price": "double"},
    aliases={
        "1stFlrSF": "first_flr_sf",
        "2ndFlrSF": "second_flr_sf",
        "3SsnPorch": "three_ssn_porch",
    },
    multiline=False,
)
NEW_HOUSES = HOUSES.unlabelled("sale_price")

# Allowed dwelling codes, and the levels of each ordinal column in ascending order.
DWELLING_CODES = (20, 30, 40, 45, 50, 60, 70, 75, 80, 85, 90, 120, 150, 160, 180, 190)
QUALITY_LEVELS = ("NA", "Po", "Fa", "TA", "Gd", "Ex")
QUALITY_COLUMNS = "bsmt_cond bsmt_qual exter_cond exter_qual fireplace_qu garage_cond garage_qual kitchen_qual pool_qc"
ORDINAL_LEVELS = dict.fromkeys(QUALITY_COLUMNS.split(), QUALITY_LEVELS) | {
    "alley": ("NA", "Grvl", "Pave"),
    "lot_shape": ("IR3", "IR2", "IR1", "Reg"),
    "lot_config": ("Inside", "Corner", "CulDSac", "FR2", "FR3"),
    "bldg_type": ("1Fam", "2fmCon", "Duplex", "TwnhsE", "Twnhs"),
    "roof_style": ("Flat", "Gable", "Gambrel", "Hip", "Mansard", "Shed"),
    "foundation": ("BrkTil", "CBlock", "PConc", "Slab", "Stone", "Wood"),
}
# Ordinal columns that must not be missing, and those whose codes are not standardised.
REQUIRED_COLUMNS = (
    "lot_shape",
    "lot_config",
    "bldg_type",
    "roof_style",
    "foundation",
    "exter_qual",
    "exter_cond",
)
UNSCALED_COLUMNS = ("exter_qual", "exter_cond")
# Nominal columns, which are one-hot encoded.
NOMINAL_COLUMNS = """
    land_contour neighborhood condition1 house_style mas_vnr_type kitchen_qual functional sale_type ms_zoning
    bsmt_exposure garage_type garage_finish fence sale_condition
""".split()
# A missing category usually means the house lacks that amenity, so it defaults to NA. These columns override that.
FILL_VALUES = {"mas_vnr_type": "None"} | dict.fromkeys(
    (
        "kitchen_qual",
        "functional",
        "sale_type",
        "ms_zoning",
        "bsmt_exposure",
        "bsmt_qual",
        "bsmt_cond",
    ),
    MOST_FREQUENT,
)
# Numeric columns not used directly as features: a categorical code, four weak predictors and three date fields.
EXCLUDED_NUMERIC_COLUMNS = """
    ms_sub_class three_ssn_porch bsmt_fin_sf2 bsmt_half_bath misc_val yr_sold mo_sold year_remod_add
""".split()

SALE_MONTH_INDEX_EXPR = (
    "IF(mo_sold BETWEEN 1 AND 12, (yr_sold - 2006L) * 12 + mo_sold - 1, NULL)"
)
N_FOLDS = 5

ORDINAL_FEATURES = tuple(
    OrdinalFeature(
        name, levels, FILL_VALUES.get(name, "NA"), name not in UNSCALED_COLUMNS
    )
    for name, levels in ORDINAL_LEVELS.items()
)
ONE_HOT_FEATURES = (
    CategoricalFeature("ms_sub_class", tuple(map(str, DWELLING_CODES))),
    *(
        CategoricalFeature(name, fill=FILL_VALUES.get(name, "NA"))
        for name in NOMINAL_COLUMNS
    ),
)


def encoder() -> ColumnEncoder:
    """Build the encoder for the numeric, derived, ordinal and one-hot house features."""
    numeric = [
        NumericFeature(name)
        for name in NUMERIC_COLUMNS
        if name not in EXCLUDED_NUMERIC_COLUMNS
    ]
    # Years before the latest remodelling: standardisation cancels the constant offset, so negating the year is enough.
    derived = [
        NumericFeature("sold_months", SALE_MONTH_INDEX_EXPR),
        NumericFeature("remodeled_ago", "-bigint(year_remod_add)"),
    ]
    return ColumnEncoder([*numeric, *derived, *ORDINAL_FEATURES, *ONE_HOT_FEATURES])


class ValidationRule(NamedTuple):
    """SQL predicates that test whether a column's value is valid (`holds`) and whether it is missing."""

    holds: str
    missing: str


def _null_safe_in_expr(column: str, values: tuple) -> str:
    """Build an IN predicate that is false rather than null for null input, so Spark can short-circuit."""
    return f"{column} IS NOT NULL AND {column} IN {values}"


def _build_validation_rules(houses: DataFrame) -> dict[str, ValidationRule]:
    rules = {
        "ms_sub_class": ValidationRule(
            _null_safe_in_expr("ms_sub_class", DWELLING_CODES), "ms_sub_class IS NULL"
        ),
        "mo_sold": ValidationRule("mo_sold BETWEEN 1 AND 12", "mo_sold IS NULL"),
        "yr_sold": ValidationRule("yr_sold IS NOT NULL", "yr_sold IS NULL"),
    }
    if "sale_price" in houses.columns:
        rules["sale_price"] = ValidationRule(
            "abs(sale_price) < double('inf')", "sale_price IS NULL OR isnan(sale_price)"
        )
    for name, levels in ORDINAL_LEVELS.items():
        non_na_levels = tuple(level for level in levels if level != "NA")
        is_valid = (
            _null_safe_in_expr(name, non_na_levels)
            if name in REQUIRED_COLUMNS
            else f"{name} IS NULL OR {name} IN {('', 'NA', *non_na_levels)}"
        )
        rules[name] = ValidationRule(is_valid, f"{sql.present(name)} IS NULL")
    return rules


def _is_valid_expr(houses: DataFrame) -> str:
    return " AND ".join(
        f"({rule.holds})" for rule in _build_validation_rules(houses).values()
    )


def valid(houses: DataFrame) -> DataFrame:
    """Return the houses that are valid for encoding and, if they have a price column, for training."""
    return houses.filter(_is_valid_expr(houses))


def rejected(houses: DataFrame) -> DataFrame:
    """Return the invalid houses, with `problems` listing each failing column and its reason (missing or unknown)."""
    checks = (
        f"struct('{name}' AS column_name, "
        f"CASE WHEN {is_valid} THEN NULL WHEN {is_missing} THEN 'missing' ELSE 'unknown' END AS reason)"
        for name, (is_valid, is_missing) in _build_validation_rules(houses).items()
    )
    invalid = houses.filter(f"({_is_valid_expr(houses)}) IS NOT TRUE")
    return invalid.selectExpr(
        "*",
        f"filter({sql.array(checks)}, check -> check.reason IS NOT NULL) AS problems",
    )


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid sales from `data_dir`, with `sale_price` renamed to `label`."""
    return as_examples(HOUSES.load(spark, data_dir))


def as_examples(houses: DataFrame) -> DataFrame:
    return ensure_parallelism(valid(houses)).withColumnRenamed("sale_price", "label")


def with_holdout(houses: DataFrame) -> DataFrame:
    """Add an 80/20 train/test `split` column, stratified by the overall quality rating."""
    return random_split(
        houses,
        {"train": 4, "test": 1},
        seed=53,
        stratify=["overall_qual"],
        with_sizes=True,
    )


def with_folds(houses: DataFrame) -> DataFrame:
    return assign_contiguous_folds(houses, N_FOLDS)
