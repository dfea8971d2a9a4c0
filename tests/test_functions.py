import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from foldwise.functions import sql, text, vectors

# Expected word:stem pairs for the published stemming algorithm, grouped by step.
STEMS = """
    caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi this:this bus:bus
    agreed:agre feed:feed luxuriated:luxuri hopping:hop hoping:hope filing:file sized:size falling:fall sing:sing
    cry:cri by:by say:say yearly:year enjoying:enjoy sayings:say yyy:yyy
    relational:relat conditional:condit rational:ration hesitancy:hesit digitizer:digit radically:radic
    differently:differ vilely:vile analogously:analog vietnamization:vietnam operator:oper feudalism:feudal
    decisiveness:decis hopefulness:hope callousness:callous sensibility:sensibl geology:geolog fluently:fluentli
    triplicate:triplic formative:format formalize:formal electricity:electr goodness:good
    revival:reviv allowance:allow airliner:airlin adjustable:adjust replacement:replac adoption:adopt
    opinion:opinion probate:probat rate:rate cease:ceas controlling:control roll:roll
    generously:generous generate:generat communism:communism arsenal:arsenal
    skies:sky dying:die news:news only:onli innings:inning succeeds:succeed proceeding:proceed
    consolatory:consolatori conspicuously:conspicu knackeries:knackeri knightly:knight knives:knive
"""


def evaluate(spark, expression, **columns):
    return (
        spark.createDataFrame([tuple(columns.values())], list(columns))
        .select(expression)
        .first()[0]
    )


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        # These posts are synthetic test data.
        (
            "<b>Fire</b> at HTTP://x.example/1 costs $50!",
            "fire at httpaddr costs dollarnumber",
        ),
        ("@bob a@b.example don't café 3.14 ---", "bob emailaddr dont caf numbernumber"),
        ("a<>b <a <b> c>", "ab a c"),
        pytest.param("x" * 200_000, "x" * 200_000, id="one very long word"),
    ],
)
def test_words_masks_entities_and_strips_non_letters(spark, raw, cleaned):
    assert evaluate(spark, text.words("raw"), raw=raw) == cleaned.split()


def test_terms_preserves_nulls_and_drops_single_letter_tokens(spark):
    posts_df = spark.createDataFrame(
        [(None,), ("a fires fire at",), ("",)], "raw string"
    ).coalesce(1)
    assert [row[0] for row in posts_df.select(text.terms("raw")).collect()] == [
        None,
        ["fire", "fire", "at"],
        [],
    ]


def test_monomials_and_weighted_sums(spark):
    assert evaluate(spark, vectors.monomials(["a", "b"], 2), a=2, b=3) == [
        1,
        2,
        3,
        4,
        6,
        9,
    ]
    assert evaluate(spark, vectors.weighted_sum("x", [2, -1], 0.5), x=[3.0, 4.0]) == 2.5
    assert [
        evaluate(spark, vectors.sigmoid(F.col("z")), z=z) for z in (-1e4, 0.0, 1e4)
    ] == [0, 0.5, 1]


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -(2**63),
        5e-324,
        -np.inf,
        "it's \\ ${env:HOME} \\u0041 🔥\n",
        [[1.5], []],
        {"a": 1},
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate(spark, F.expr(sql.literal(value)), unused=0) == value
