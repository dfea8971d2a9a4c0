import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from foldwise.llm import queries
from foldwise.llm.token_counts import UNITS_PER_NAT, UnigramModel, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    sort_nulls_first,
    generate_text,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return UnigramModel.from_sentencepiece(f"{tokenizer_dir}/piece_bpe_32k.model")


def enumerate_segmentations(text, costs, score_unknown):
    """Yield the cost and token count of every possible segmentation of the text."""
    if not text:
        yield 0, 0
    for stop in range(1, len(text) + 1):
        prefix_score = (
            (costs[text[:stop]], 1)
            if text[:stop] in costs
            else score_unknown(text[0]) if stop == 1 else None
        )
        if prefix_score:
            for cost, count in enumerate_segmentations(
                text[stop:], costs, score_unknown
            ):
                yield prefix_score[0] + cost, prefix_score[1] + count


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(0, 6), max_size=20
    ),
    st.lists(st.text("abé\U0001f600", min_size=1, max_size=9)),
    st.booleans(),
)
def test_trie_finds_optimal_segmentation(costs, pretokens, byte_fallback):
    def score_unknown(character):
        return max(costs.values(), default=0) + 10 * UNITS_PER_NAT, (
            len(character.encode()) if byte_fallback else 1
        )

    actual = zip(*UnigramModel(costs, byte_fallback).score(pretokens))
    assert list(actual) == [
        min(enumerate_segmentations(text, costs, score_unknown)) for text in pretokens
    ]


def test_counts_match_reference_unigram_implementation(spark, model, large_corpus):
    long_words = " ".join(
        generate_text(seed, 200).replace(" ", "")[:size]
        for seed, size in enumerate((254, 255, 256, 900))
    )
    docs = make_edge_case_df(
        spark,
        [
            "The trees shared their prefixes.",
            generate_text(0, 5000),
            long_words,
            *EDGE_CASE_TEXTS,
        ],
    )
    pieces = [(piece, -cost / UNITS_PER_NAT) for piece, cost in model.costs.items()]
    reference_model = Unigram(
        [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256)), *pieces],
        0,
        True,
    )

    def get_reference_counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return len(words), sum(
            len(reference_model.tokenize(f"▁{word}")) for word in words
        )

    expected = sort_nulls_first(
        (doc_id, *get_reference_counts(text))
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    )
    assert (
        collect_sorted_tuples(
            count_tokens(docs, model), "doc_id", "n_pretokens", "n_tokens"
        )
        == expected
    )


def test_empty_table(spark, model):
    assert collect_sorted_tuples(count_tokens(documents(spark, []), model)) == []


def test_query_approximates_bpe_token_count(spark, sample_dir, tokenizer_dir):
    texts = [
        " ".join(text.split())
        for text, in collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
        )
    ]
    bpe_ids = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    ).encode(texts, num_threads=1)
    counts = [
        count
        for count, in collect_sorted_tuples(
            queries.token_totals(spark, sample_dir), "n_tokens"
        )
    ]
    assert len(counts) == len(texts) and sum(counts) == pytest.approx(
        sum(map(len, bpe_ids)), rel=0.06
    )
