import numpy as np
from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.code_search import find_nearest_codes, sign_code
from foldwise.runtime import create_small_df
from tests.llm.corpora import collect_sorted_tuples

CODES_SCHEMA = "id bigint, code binary"


def brute_force_neighbors(codes, query_codes, k):
    def to_int(code):
        return int.from_bytes(code, "little")

    return sorted(
        (query_id, neighbor_id, distance, rank)
        for query_id, query_code in query_codes
        for rank, (distance, neighbor_id) in enumerate(
            sorted(
                ((to_int(query_code) ^ to_int(code)).bit_count(), code_id)
                for code_id, code in codes
            )[:k],
            1,
        )
    )


def test_search_is_exact_with_duplicates_clusters_and_ties(spark):
    rng = np.random.default_rng(0)
    center = rng.integers(2, size=40)
    cluster_bits = center ^ (rng.random((150, 40)) < 0.05)
    bits = rng.permutation(
        np.vstack(
            [rng.integers(2, size=(150, 40)), cluster_bits, np.tile(center, (150, 1))]
        )
    )
    codes = [(i - 7, np.packbits(row).tobytes()) for i, row in enumerate(bits)]
    query_codes = codes[::3]
    actual = find_nearest_codes(
        create_small_df(spark, codes, CODES_SCHEMA),
        create_small_df(spark, query_codes, CODES_SCHEMA),
        k=7,
        task_rows=80,
    )
    assert collect_sorted_tuples(actual) == brute_force_neighbors(codes, query_codes, 7)


def test_handles_edge_case_rows_and_fewer_than_k_codes(spark):
    valid_rows = [(1, b"\x00\x00\x00"), (2, b"\xff\xff\xff\xff"), (2**40, b"\x01")]
    rows = [
        *valid_rows,
        valid_rows[0],
        (1, b"\x07"),
        (None, b"\x00"),
        (4, None),
        (5, b""),
    ]
    codes = create_small_df(spark, rows, CODES_SCHEMA).withColumns(
        {"shard": F.lit("x"), "bound": F.lit(0), "rank": F.lit(0)}
    )
    assert collect_sorted_tuples(
        find_nearest_codes(codes, codes, k=5)
    ) == brute_force_neighbors(valid_rows, valid_rows, 5)


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = create_small_df(spark, [(1, b"a")], CODES_SCHEMA)
    empty_df = create_small_df(spark, [], CODES_SCHEMA)
    assert (
        collect_sorted_tuples(find_nearest_codes(non_empty_df, empty_df))
        == collect_sorted_tuples(find_nearest_codes(empty_df, non_empty_df))
        == []
    )


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, 3.0, -4.0, 5.0],
        [0.5] * 8,
        [],
        None,
    ]
    df = create_small_df(spark, enumerate(vectors), "id int, vector array<float>")
    codes = collect_sorted_tuples(
        df.select("id", sign_code(F.col("vector")).alias("code"))
    )
    assert [code for _, code in codes] == [
        bytes([0b10000110, 0b10000000]),
        b"\xff",
        None,
        None,
    ]
