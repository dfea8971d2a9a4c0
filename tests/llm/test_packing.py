import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm.encoding import Encoder, WordEncoder
from foldwise.llm.packing import (
    PackingConfig,
    assign_pieces,
    list_pieces,
    pack_sequences,
)
from foldwise.llm.queries import load_word_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    generate_text,
    collect_sorted_tuples,
)

SMALL_LAYOUT = PackingConfig(capacity=100, break_even=50, group_bytes=8000)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return load_word_encoder(tokenizer_dir)


@pytest.mark.parametrize(
    "name, kind", [("word_bpe_49k.json", WordEncoder), ("byte_bpe_50k.json", Encoder)]
)
def test_packing_round_trips_every_document(
    spark, tokenizer_dir, large_corpus, name, kind
):
    docs = make_edge_case_df(
        spark,
        [
            *(generate_text(i, i) for i in range(1, 70)),
            generate_text(0, 2000),
            "a<|endoftext|>b",
            *EDGE_CASE_TEXTS,
        ],
    )
    sequences = (
        pack_sequences(docs, kind(f"{tokenizer_dir}/{name}"), SMALL_LAYOUT)
        .toArrow()
        .to_pylist()
    )
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        num_tokens = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == num_tokens
            num_tokens += piece["length"]
            piece_tokens = ids[piece["offset"] : num_tokens]
            pieces_by_doc[piece["doc_id"], piece["copy"]].append(
                (piece["start"], piece["doc_tokens"], piece_tokens)
            )
        assert num_tokens == sequence["n_tokens"] and not any(ids[num_tokens:])
        assert len(ids) == (num_tokens if num_tokens.bit_count() == 1 else 100)
        assert sequence["cost"] == pytest.approx(
            sum(SMALL_LAYOUT.cost(piece["length"]) for piece in sequence["pieces"])
        )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.96 * 100 * len(
        sequences
    )

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    texts = dict(collect_sorted_tuples(docs, "doc_id", "text"))
    assert set(pieces_by_doc) == {(doc_id, 0) for doc_id in texts} | {(0, 1)}
    for (doc_id, _), pieces in pieces_by_doc.items():
        expected = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        reassembled = []
        for start, total, ids in sorted(pieces):
            assert (start, total) == (len(reassembled), len(expected))
            reassembled += ids
        assert reassembled == expected


def test_digests_are_independent_of_partitioning(spark, encoder):
    docs = documents(spark, [None, *(generate_text(i % 40, 30) for i in range(120))])
    first, second = (
        collect_sorted_tuples(
            list_pieces(pack_sequences(docs.repartition(n), encoder, SMALL_LAYOUT))
        )
        for n in (1, 4)
    )
    assert first == second and first[0][:5] == (
        0,
        0,
        1,
        zlib.crc32(bytes([2, 0, 0, 0])),
        1,
    )


def test_empty_table(spark, encoder):
    assert collect_sorted_tuples(pack_sequences(documents(spark, []), encoder)) == []


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t'sΣς\u0301\u00a0<|1é.,#-")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), {})
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_encoder_matches_tokenizer_on_unicode_with_cold_and_warm_cache(encoder):
    text = (
        " ".join(f"{char} A{char}Σ, {char * 2}'S.!" for char in map(chr, range(0x600)))
        + " <|endoftext|>"
    )
    cache = {}
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    for _ in range(2):
        assert encoder.encode(pa.array([text]), cache)[0].tolist() == expected


@given(st.lists(st.integers(1, 100), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    num_sequences = math.ceil(sum(lengths) / 100)
    free_capacity = [100] * num_sequences
    costs = [0.0] * num_sequences
    remaining = list(lengths)
    for sequence, piece, offset, length in assign_pieces(lengths, SMALL_LAYOUT):
        assert remaining[piece] == max(remaining) == lengths[piece] - offset
        candidates = [
            i for i in range(num_sequences) if free_capacity[i] >= remaining[piece]
        ]
        if candidates:
            assert (sequence, length) == (
                min(candidates, key=costs.__getitem__),
                remaining[piece],
            )
        else:
            assert length == free_capacity[sequence] == max(free_capacity)
        free_capacity[sequence] -= length
        costs[sequence] += SMALL_LAYOUT.cost(length)
        remaining[piece] -= length
    assert not any(remaining)
