"""Small synthetic test tables with a clear signal and many edge cases. All posts, names and values are fictional."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from foldwise.plans.houses import table as house
from foldwise.sources.tables import Table

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
}
ARROW_TYPES |= {
    f"array<{name}>": pa.list_(arrow_type) for name, arrow_type in ARROW_TYPES.items()
}

# Synthetic text covering parsing and tokenization edge cases.
EDGE_CASE_TEXTS = [
    "",
    "NA",
    " NA ",
    "!!! ...",
    "<b>Fire</b> at HTTP://x.example/1 costs $50!",
    "@bob a@b.example don't café 3.14 ---",
    'She said "run", then\\left\\',
    '"',
    "line one\nline two\r\nline three\rend\r",
    "\ttabs and odd\x1cspaces\u0085here ",
    "#İSTANBUL Kelvin ٣٤ km 🔥🔥",
    "﻿id,keyword,location,text,target",
    "storm flooding " * 1500 + "finale",
]


def write(
    directory: Path | str, table: Table, rows: list[dict], name: str | None = None
) -> str:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in table.columns.items()
        ]
    )
    path = Path(directory, f"{name or table.name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def _add_edge_cases_and_ids(
    random, rows: list[dict], overrides: list[dict], key: str = "id", repeats: int = 0
) -> list[dict]:
    """Apply each override to one row, assign shuffled IDs that extend beyond 32 bits, and optionally add duplicates."""
    rows = [row | override for row, override in zip(rows, overrides)] + rows[
        len(overrides) :
    ]
    ids = (random.permutation(len(rows)) * 2**27 - 1000).tolist()
    rows = [
        row | {key: row_id if key == "id" else f"p{row_id}"}
        for row, row_id in zip(rows, ids)
    ]
    return rows + rows[:repeats] + rows[: repeats // 2]


def tweets(
    random, n: int, keywords=("fire", "gas%20leak", "party", " Fire", "", "é", None)
) -> list[dict]:
    words_by_class = [
        "dancing loved songs lunches movie happily".split(),
        "flooding burned crashes rescuers killed storm".split(),
    ]
    neutral_words = [
        "the",
        "a",
        "to",
        *("".join(random.choice(list("bdgklmaeiou"), 6)) for _ in range(250)),
    ]
    rows = []
    for target in random.integers(2, size=n).tolist():
        words = [
            *random.choice(words_by_class[target], 3),
            *random.choice(words_by_class[1 - target], 1),
            *random.choice(neutral_words, 3),
        ]
        text = " ".join(random.permutation(words)[: random.integers(4, 8)])
        rows.append(
            {
                "keyword": random.choice(np.array(keywords)),
                "location": 'Town, "X"',
                "text": text,
                "target": target,
            }
        )
    duplicates = [
        {"text": "rescuers in the storm", "keyword": "fire", "target": int(i > 1)}
        for i in range(30)
    ]
    return _add_edge_cases_and_ids(
        random,
        rows,
        [
            *({"text": text} for text in EDGE_CASE_TEXTS),
            {"target": None},
            {"target": 2},
            *duplicates,
        ],
        repeats=16,
    )


def houses(random, n: int, *extra: dict) -> list[dict]:
    rows = []
    for _ in range(n):
        size = random.normal()
        row = {
            name: int(500 + 100 * size + 50 * random.normal())
            for name in house.NUMERIC_COLUMNS
        }
        row |= {
            name: random.choice(["A", "b", "b", "it's ${x}", "NA", "", None])
            for name in house.STRING_COLUMNS
        }
        row |= {
            name: random.choice(levels[name in house.REQUIRED_COLUMNS :])
            for name, levels in house.ORDINAL_LEVELS.items()
        }
        row |= {
            "ms_sub_class": random.choice(house.DWELLING_CODES[:5]),
            "overall_qual": int(np.clip(5 + 1.5 * size, 1, 10)),
            "mo_sold": random.integers(1, 13),
            "yr_sold": random.integers(2005, 2008),
            "pool_area": 0,
            "low_qual_fin_sf": None,
            "street": None,
            "sale_price": float(int(180_000 + 50_000 * size + 5000 * random.normal())),
        }
        rows.append(row)
    edge_case_values = {
        "ms_sub_class": [None, 25],
        "mo_sold": [None, 0, 13],
        "yr_sold": [None],
        "sale_price": [None, NAN, INF],
        "lot_frontage": [None, NAN, -INF],
        "overall_qual": [None],
        "year_remod_add": [None],
        "lot_shape": [None, "IR4", "NA"],
        "exter_qual": ["", "TA "],
        "kitchen_qual": [None, "gd"],
    }
    overrides = [
        {name: value} for name, values in edge_case_values.items() for value in values
    ]
    return _add_edge_cases_and_ids(
        random, rows, [*extra, *overrides, {"mo_sold": 0, "foundation": None}]
    )


def passengers(random, n: int, *extra: dict) -> list[dict]:
    rows = []
    for _ in range(n):
        sex = random.choice(["male", "female"])
        pclass = random.integers(1, 4)
        age = random.integers(1, 80)
        survived = (
            2.5 * (sex == "female") - 0.6 * pclass - age / 60 + random.logistic() > 0
        )
        numeric_fields = {
            "survived": int(survived),
            "pclass": pclass,
            "age": age,
            "fare": random.integers(40, 800) / 8,
        }
        numeric_fields |= {"sib_sp": random.integers(3), "parch": random.integers(3)}
        string_fields = {
            "name": 'Doe, Mx. "Q"\nJr',
            "sex": sex,
            "ticket": "GROUP",
            "cabin": "",
            "embarked": random.choice(list("CQS")),
        }
        rows.append(
            {name: str(value) for name, value in numeric_fields.items()} | string_fields
        )
    edge_case_values = {
        "survived": [None, "", "yes", "2", "-0", "1\n"],
        "pclass": [" 3 ", "3rd", "1234567890", "\t1"],
        "sex": [None, "Male"],
        "age": [None, "", "040", "+19.5", "unknown", "5.", ".5", " ", "NA", "٣"],
        "sib_sp": ["1.0"],
        "parch": [None],
        "fare": ["", "7,25", "nan", "1e2", "500", "499.99"],
        "embarked": [None, "", "s", "X"],
    }
    overrides = [
        {name: value} for name, values in edge_case_values.items() for value in values
    ]
    return _add_edge_cases_and_ids(
        random,
        rows,
        [*extra, *overrides, {"age": "x", "fare": "x"}],
        "passenger_id",
        repeats=20,
    )


def _make_invalid_overrides(
    column: str, valid_array: list, invalid_values=(None, NAN, INF)
) -> list[dict]:
    arrays = [
        None,
        [],
        valid_array[:-1],
        [*valid_array, valid_array[0]],
        *([value, *valid_array[1:]] for value in invalid_values),
    ]
    return [*({column: array} for array in arrays), {"label": None}]


def _sample_around_prototypes(
    random, labels: np.ndarray, n_features: int, variation: float, noise: float
) -> np.ndarray:
    prototypes = random.uniform(0.2, 0.8, (labels.max() + 1, n_features))
    low_rank_offsets = random.normal(size=(len(labels), 3)) @ random.normal(
        0, variation, (3, n_features)
    )
    return (
        prototypes[labels]
        + low_rank_offsets
        + random.normal(0, noise, low_rank_offsets.shape)
    )


def generate_digits(random, n: int) -> list[dict]:
    labels = random.permutation(n) % 10
    images = np.pad(
        255 * _sample_around_prototypes(random, labels, 144, 0.06, 0.02).clip(0, 1),
        [(0, 0), (320, 320)],
    )
    rows = [
        {"pixels": image.astype(int).tolist(), "label": str(label)}
        for image, label in zip(images, labels)
    ]
    overrides = [
        *_make_invalid_overrides("pixels", rows[0]["pixels"], [None]),
        *({"label": text} for text in ("", "?", "10", "3\n", "٣")),
    ]
    return _add_edge_cases_and_ids(random, rows + [rows[-1]] * 8, overrides)


def generate_faces(random, n: int) -> list[dict]:
    labels = np.maximum(random.permutation(n) % 6 - 1, 0)
    rows = [
        {"pixels": image.tolist(), "label": label}
        for image, label in zip(
            _sample_around_prototypes(random, labels, 256, 0.04, 0.002), labels
        )
    ]
    return _add_edge_cases_and_ids(
        random,
        rows + [rows[-1]] * 4,
        _make_invalid_overrides("pixels", rows[0]["pixels"]),
    )


def flowers(random, n: int) -> list[dict]:
    means = np.array([[5.0, 3.4, 1.5, 0.3], [5.9, 2.8, 4.3, 1.3], [6.6, 3.0, 5.5, 2.0]])
    rows = [
        {
            "features": (means[i % 3] + random.normal(0, 0.3, 4)).round(1).tolist(),
            "label": i % 3,
        }
        for i in range(n)
    ]
    return _add_edge_cases_and_ids(
        random, rows, _make_invalid_overrides("features", rows[0]["features"])
    )


def points(random, n: int) -> list[dict]:
    rows = []
    for i, angle in enumerate(random.uniform(0, np.pi, n)):
        point = np.array(
            [1 - np.cos(angle), 0.5 - np.sin(angle)]
            if i % 2
            else [np.cos(angle), np.sin(angle)]
        )
        rows.append(
            {
                "features": (point + random.normal(0, 0.2, 2)).round(6).tolist(),
                "label": i % 2,
            }
        )
    edge_case_points = [[0.0, 1.0], [-0.0, 2.0], [900.0, -3.0], *[[0.25, 0.25]] * 12]
    return _add_edge_cases_and_ids(
        random,
        rows,
        [
            *_make_invalid_overrides("features", [0.5, 0.5]),
            {"label": 2},
            *({"features": p} for p in edge_case_points),
        ],
    )
