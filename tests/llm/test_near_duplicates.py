import random
import re
from itertools import combinations

import numpy as np
import pytest

from foldwise.llm import near_duplicates, queries
from foldwise.llm.components import connected_components
from foldwise.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from foldwise.llm.sketches import fast_sketches
from foldwise.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    generate_text,
    collect_sorted_tuples,
)


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(texts):
    shingle_sets = [shingle_set(text) for text in texts]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_edge_cases():
    """Generate transitive chains, pairs at and just below the threshold, boilerplate, and copies with varying edit counts."""
    rng = random.Random(0)
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 80)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for seed in range(10, 16):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 78 + seed % 2])]
    texts += [f"{generate_text(100 + i, 4 + i // 2)} {boilerplate}" for i in range(60)]
    for num_edits in [1, 2, 3, 4, 5, 6] * 8:
        words = generate_text(3, 150).split()
        for position in rng.sample(range(150), num_edits):
            words[position] = str(rng.random())
        texts.append(" ".join(words))
    texts += [generate_text(4, 30)] * 20 + [
        generate_text(4, 30).upper().replace(" ", "\n\t"),
        generate_text(5, 20_000),
        generate_text(5, 19_000),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_edge_cases()
    assert collect_sorted_tuples(
        group_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_splitting_oversized_candidate_groups_loses_no_edges(
    spark, large_corpus, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MOST_DOCUMENTS", 2)
    texts = make_near_duplicate_edge_cases()
    assert collect_sorted_tuples(
        group_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_shared_boilerplate_does_not_inflate_candidate_count(spark, monkeypatch):
    candidate_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "MOST_DOCUMENTS", 16)
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda candidates, *args: candidate_counts.append(candidates.count())
        or original_verify(candidates, *args),
    )
    texts = [
        f"{generate_text(0, 90)} {generate_text(seed, 25)}" for seed in range(1, 400)
    ]
    assert (
        group_near_duplicates(documents(spark, texts)).filter("NOT kept").count() == 0
    )
    assert candidate_counts[0] < 10 * len(texts) and candidate_counts[1:] == [0]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_edge_case_df(
        spark,
        [generate_text(0, 60), generate_text(0, 59), generate_text(1, 60), "", ""],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        docs.filter("NOT doc_id <=> 1").distinct()
    )


def test_empty_table(spark):
    assert collect_sorted_tuples(group_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    unions = np.random.default_rng(size).integers(
        2**63, size=(300, size), dtype=np.uint64
    )
    full_sketches = fast_sketches(list(unions), 128)
    subset_sketches = fast_sketches(list(unions[:, size // 4 :]), 128)
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert (
        subset_sketches.max() < 2**64 - 1
        and fast_sketches([unions[0, :1]], 128).max() < 2**64 - 1
    )
    assert (
        abs(similarity.mean() - 0.75) < 0.01
        and similarity.std() < 1.1 * (0.75 * 0.25 / 128) ** 0.5
    )


def test_connected_components_of_path_and_star_graphs_across_many_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:]),
    ]
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), task_links=75
    )
    assert dict(collect_sorted_tuples(actual)) == {
        a: b for a, b in reference_connected_components(nodes, edges).items() if a != b
    }
