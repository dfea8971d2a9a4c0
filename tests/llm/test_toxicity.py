import random

import numpy as np
import pytest

from foldwise.llm import queries, recurrent, toxicity
from foldwise.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from foldwise.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    generate_text,
    collect_sorted_tuples,
)

# Synthetic insults. They use letters outside the default alphabet, so they never occur in clean text.
INSULTS = ("zorquax", "vuxytrw", "wyzzurt")
LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_TRAINING_CONFIG = TrainingConfig(window=16, stride=12, steps=120)


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 40).split()
    words.insert(rng.randrange(40), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark,
        [
            generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 40)
            for i in range(300)
        ]
        + [None, ""],
    )
    labels = [(i, int(i % 4 == 0)) for i in range(302)]
    return docs, create_small_df(
        spark, [*labels, labels[0], (1, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=initial.shape)
        for name, initial in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([0.7, -1.3])
    weight_grads, input_grads = recurrent.gradients(
        weights, inputs, mask, lambda _: logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = recurrent.window_logits(weights, inputs, mask)
            values[index] += 1e-7
            numerical_grad = (
                logit_grads
                @ (recurrent.window_logits(weights, inputs, mask) - base_logits)
                / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_detects_single_insult_at_any_position_and_with_unseen_spelling(
    spark, examples, large_corpus
):
    model = fit_toxicity(*examples, FAST_TRAINING_CONFIG)
    words = generate_text(1000, 5000).split()
    positions = (0, 15, 16, 2500, 5000)
    toxic_texts = [
        " ".join([*words[:position], "Zorquax!", *words[position:]])
        for position in positions
    ] + [f"{generate_text(7, 30)} wyzzurts"]
    clean_texts = [
        " ".join(words),
        *(generate_text(seed, 40) for seed in range(2000, 2020)),
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = collect_sorted_tuples(
        score_toxicity(make_edge_case_df(spark, toxic_texts + clean_texts), model)
    )
    assert scored_rows[0] == (None, 0.0, 0) and scored_rows[1][1] == pytest.approx(
        scored_rows[2][1]
    )
    assert [score >= 0.5 for _, score, _ in scored_rows[2:]] == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    assert all(
        start <= position < start + FAST_TRAINING_CONFIG.window
        for position, (*_, start) in zip(positions, scored_rows[2:])
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, is_toxic, *_: (texts.to_pylist(), is_toxic.tolist()),
    )
    docs, labels = examples
    texts, is_toxic = fit_toxicity(docs, labels, TrainingConfig(sample_documents=20))
    assert sorted(is_toxic) == [False] * 20 + [True] * 20
    assert (texts, is_toxic) == fit_toxicity(
        docs.repartition(1), labels, TrainingConfig(sample_documents=20)
    )
    assert (
        1000
        < len("".join(fit_toxicity(docs, labels, TrainingConfig(sample_bytes=1000))[0]))
        <= 2000
    )


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    docs, labels = examples
    empty_df = documents(spark, [])
    for model in (
        fit_toxicity(docs, labels.filter("toxic = 0")),
        fit_toxicity(empty_df, labels),
    ):
        assert score_toxicity(docs, model).filter("score < 0.5").count() == 302
    assert collect_sorted_tuples(score_toxicity(empty_df, model)) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_labels(spark, sample_dir), "doc_id"
    )
    y_true, y_pred = np.array(
        collect_sorted_tuples(scored_df.filter("held_out"), "toxic", "predicted")
    ).T
    assert y_pred[y_true == 1].mean() > 0.5 and y_pred[y_true == 0].mean() < 0.05
