import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from foldwise import runtime
from foldwise.llm import languages, queries
from foldwise.llm.languages import fit_languages, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    generate_text,
    collect_sorted_tuples,
)

CONTEXT_ORDER = 3
# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aabcdé", "bb": "cdeffgß"}
TRAINING_DATA = [
    (generate_text(seed, 150, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(8)
]


def to_normalized_bytes(text):
    return bytes(CONTEXT_ORDER) + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    )


def brute_force_code_length(training_texts, text):
    """Compute the code length byte by byte, using PPM method C with exclusion."""
    next_byte_counts = defaultdict(Counter)
    for content in map(to_normalized_bytes, training_texts):
        for i in range(CONTEXT_ORDER, len(content)):
            for depth in range(CONTEXT_ORDER + 1):
                next_byte_counts[content[i - depth : i]][content[i]] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None,
            (next_byte_counts[context[start:]] for start in range(CONTEXT_ORDER + 1)),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    content = to_normalized_bytes(text)
    return -sum(
        math.log2(probability(content[i - CONTEXT_ORDER : i], content[i]))
        for i in range(CONTEXT_ORDER, len(content))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts, langs = zip(
        *TRAINING_DATA, (None, "cc"), ("123", "cc"), ("unlabelled", None)
    )
    return documents(spark, texts, langs=langs)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, CONTEXT_ORDER)


def test_code_lengths_match_brute_force_across_blocks(model, monkeypatch):
    monkeypatch.setattr(languages, "_BYTES_AT_ONCE", 50)
    texts = [
        generate_text(99, 60, "abcdefgéß"),
        "",
        "a",
        " AB, cd... 7 É!",
        "zzz 漢",
        TRAINING_DATA[0][0],
    ]
    expected = [
        [
            brute_force_code_length(
                [t for t, label in TRAINING_DATA if label == lang], text
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(labelled):
    for tree in fit_languages(labelled, CONTEXT_ORDER, max_nodes=300).trees.values():
        assert 100 < len(tree.grams) <= 150
        for context in (b"aab", b" cd", b"zzz", b"\0\0\0"):
            ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
            assert np.exp2(-tree.bits(ngrams, CONTEXT_ORDER)).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_remaining_ngrams(labelled, model):
    for lang, tree in fit_languages(
        labelled, CONTEXT_ORDER, max_nodes=300
    ).trees.items():
        full_tree = model.trees[lang]
        assert len(tree.grams) < len(full_tree.grams)
        assert tree.gram_bits == pytest.approx(
            full_tree.gram_bits[np.searchsorted(full_tree.grams, tree.grams)]
        )


def test_model_over_broadcast_limit_raises_instead_of_pruning(labelled, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(runtime.SizeLimitError, match="context trees"):
        fit_languages(labelled, CONTEXT_ORDER)


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(
    spark, model, large_corpus
):
    docs = make_edge_case_df(
        spark,
        [
            f"{generate_text(1, 3000, ALPHABETS['aa'])} {generate_text(2, 9000, ALPHABETS['bb'])}",
            *EDGE_CASE_TEXTS,
        ],
    )
    predictions = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(None, "und", 0.0), (0, "bb", 1.0), (0, "bb", 1.0)]
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, predictions[3:], strict=True):
        assert (
            (lang in ALPHABETS and 0.5 <= score <= 1)
            if any(map(str.isalpha, text or ""))
            else lang == "und"
        )


def test_ties_and_empty_tables(spark):
    duplicates_df = documents(spark, ["abc", "abc"], langs=["y", "x"])
    empty_df = documents(spark, [])
    assert (
        collect_sorted_tuples(
            identify_languages(duplicates_df, fit_languages(duplicates_df)),
            "lang_pred",
            "score",
        )
        == [("x", 0.5)] * 2
    )
    empty_model = fit_languages(empty_df)
    assert (
        collect_sorted_tuples(
            identify_languages(duplicates_df, empty_model), "lang_pred", "bits"
        )
        == [("und", None)] * 2
    )
    assert collect_sorted_tuples(identify_languages(empty_df, empty_model)) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.language_predictions(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
