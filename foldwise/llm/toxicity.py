"""Toxicity scores from a bidirectional recurrent network with attention over word and character inputs.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so out-of-vocabulary
words still carry a signal. Texts are scored in overlapping windows and take their maximum window score, so clean
text cannot dilute a toxic passage. Labels are per document, so training also uses each document's highest-scoring
window.

The network is trained on a bounded sample of the labelled documents. Scoring runs on the executors, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm import recurrent
from foldwise.llm.sketches import shingle_hashes
from foldwise.llm.texts import (
    Words,
    span_offsets,
    flatten_bytes,
    from_bytes,
    select_id_and_text,
    normalize_letters,
    map_texts,
    span_ids,
    span_positions,
    slice_by_weight,
)
from foldwise.runtime import broadcast_model, checkpoint

GRAM_BYTES = (4, 6, 8)
# A word or n-gram is discriminative if its toxic-to-clean frequency ratio is at least this and is significant.
MIN_RATIO = 4
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, network dimensions and training schedule.

    The sample holds whole texts, capped per class by `sample_documents` and `sample_bytes`. The vocabulary holds the
    `context_words` most frequent words and up to `telling_features` discriminative words and n-grams of each length.
    Windows are `window` words long and start every `stride` words.
    """

    sample_documents: int = 2500
    sample_bytes: int = 8 * 2**20
    context_words: int = 64
    telling_features: int = 4096
    window: int = 128
    stride: int = 96
    embedding: int = 8
    hidden: int = 12
    steps: int = 160
    batch: int = 32
    rate: float = 0.03
    decay: float = 0.01
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must lie between 1 and the window's length")


@dataclass(frozen=True)
class Vocabulary:
    """Words and integer-encoded character n-grams that have embeddings. Unknown words share the last word row."""

    words: tuple[str, ...]
    grams: np.ndarray

    @cached_property
    def _indexes(self) -> tuple[pa.Array, pd.Index]:
        return pa.array(self.words, pa.large_string()), pd.Index(self.grams)

    def spell(self, distinct_words: pa.Array) -> "_Spellings":
        known_words, known_ngrams = self._indexes
        word_ids, rows = [], []
        for word_id, ngrams in _character_ngrams(distinct_words):
            row = known_ngrams.get_indexer(ngrams)
            word_ids.append(word_id[row >= 0])
            rows.append(row[row >= 0])
        word_ids = np.concatenate(word_ids)
        word_rows = pc.index_in(distinct_words, known_words).fill_null(len(self.words))
        ngram_rows = np.concatenate(rows)[np.argsort(word_ids, kind="stable")]
        return _Spellings(
            word_rows.to_numpy(),
            ngram_rows,
            span_offsets(np.bincount(word_ids, minlength=len(distinct_words))),
        )


@dataclass(frozen=True)
class _Spellings:
    """Embedding table indices for distinct words: word `i` has the n-grams `gram_rows[bounds[i]:bounds[i + 1]]`."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    bounds: np.ndarray

    def _grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into `codes`, embedding row and pooling weight for every known n-gram of the words."""
        counts = self.bounds[codes + 1] - self.bounds[codes]
        word_indices = span_ids(counts)
        return (
            word_indices,
            self.gram_rows[span_positions(self.bounds[codes], counts)],
            counts[word_indices, None] ** -0.5,
        )

    def embed(self, weights: recurrent.Weights, codes: np.ndarray) -> np.ndarray:
        """Return one row per word, concatenating its word embedding and pooled character n-gram embedding."""
        word_embeddings = weights["words"][self.word_rows[codes]]
        word_indices, rows, pool_weights = self._grams_of(codes)
        char_embeddings = np.zeros_like(word_embeddings)
        np.add.at(
            char_embeddings,
            word_indices,
            weights["grams"][rows] * pool_weights.astype(word_embeddings.dtype),
        )
        return np.hstack([word_embeddings, char_embeddings])

    def gradients(
        self, weights: recurrent.Weights, codes: np.ndarray, output_grads: np.ndarray
    ) -> recurrent.Weights:
        """Backpropagate gradients from the output of `embed` to the two embedding tables."""
        word_grads, char_grads = np.hsplit(output_grads, 2)
        word_indices, rows, pool_weights = self._grams_of(codes)
        sparse_grads = {
            "words": (self.word_rows[codes], word_grads),
            "grams": (rows, char_grads[word_indices] * pool_weights),
        }
        return {
            name: np.column_stack(
                [np.bincount(rows, column, len(weights[name])) for column in values.T]
            )
            for name, (rows, values) in sparse_grads.items()
        }


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: recurrent.Weights
    window: int
    stride: int

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and the word offset of its highest-scoring window. Both are 0 if it has no words."""
        words = _tokenize(texts)
        nonempty_ids = np.flatnonzero(words.counts)
        logits, starts = self.worst_windows(
            words, self.vocabulary.spell(words.distinct), nonempty_ids
        )
        scores = np.zeros(len(texts))
        window_starts = np.zeros(len(texts), np.int64)
        scores[nonempty_ids], window_starts[nonempty_ids] = (
            recurrent.sigmoid(logits),
            starts,
        )
        return scores, window_starts

    def worst_windows(
        self, words: Words, lookup: _Spellings, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum window logit of each selected text and that window's start offset.

        The last window is aligned to the end of the text, so only texts shorter than a window are padded.
        """
        last_starts = np.maximum(words.counts[text_ids] - self.window, 0)
        n_windows = -(-last_starts // self.stride) + 1
        window_to_text = span_ids(n_windows)
        starts = np.minimum(
            span_positions(0, n_windows) * self.stride, last_starts[window_to_text]
        )
        logits = np.empty(len(window_to_text))
        for batch in slice_by_weight(
            np.ones(len(window_to_text), int), _WINDOW_BATCH_SIZE
        ):
            _, inputs, mask = self.inputs(
                words, lookup, text_ids[window_to_text[batch]], starts[batch]
            )
            logits[batch] = recurrent.window_logits(self.weights, inputs, mask)
        max_indices = np.lexsort((-logits, window_to_text))[
            span_offsets(n_windows)[:-1]
        ]
        return logits[max_indices], starts[max_indices]

    def inputs(
        self, words: Words, lookup: _Spellings, text_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word codes, network input tensor and mask of non-padding steps for the given windows."""
        positions = words.bounds[text_ids] + starts + np.arange(self.window)[:, None]
        mask = positions < words.bounds[text_ids + 1]
        codes = words.codes[positions[mask]]
        rows = np.full(mask.shape, -1)
        rows[mask], distinct_codes = pd.factorize(codes)
        embeddings = np.pad(
            lookup.embed(self.weights, distinct_codes), ((0, 1), (0, 0))
        )
        return codes, embeddings.take(rows, axis=0).mT, mask


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a hash-based sample of the documents labelled 0 or 1 in `labels`, which holds `(doc_id, toxic)`.

    Other labels, null ids and texts with no words are not trained on. A document with both labels is toxic. Exact
    and most near duplicates are deduplicated. With no toxic examples, the model classifies everything as non-toxic.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.expr("toxic = 1")).alias("toxic"))
    )
    texts = select_id_and_text(docs)
    matched_labels = checkpoint(doc_labels.join(texts, "doc_id", "left_semi"))
    class_counts = dict(matched_labels.groupBy("toxic").count().collect())
    sample = _sample_documents(texts, matched_labels, config)
    prior = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
    return train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score, window_start)` for each input row.

    Scores range from 0 to 1. `window_start` is the word offset of the highest-scoring window, or of the first on a
    tie. Texts are never truncated. A text that is null or has no words scores 0. Duplicate rows and null ids are
    scored like any other row, and empty input returns no rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        scores, starts = model_broadcast.value.score(chunk["text"])
        return {"doc_id": chunk["doc_id"], "score": scores, "window_start": starts}

    return map_texts(
        select_id_and_text(docs),
        score_chunk,
        "doc_id bigint, score double, window_start bigint",
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the network to labelled texts, using class-balanced batches reweighted to match `prior`."""
    words = _tokenize(texts)
    rng = np.random.default_rng(config.seed)
    vocabulary, initial_log_ratios = _choose_vocabulary(words, labels, config)
    weights = recurrent.initial_weights(2 * config.embedding, config.hidden, rng)
    for name, log_ratios in initial_log_ratios.items():
        weights[name] = np.zeros((len(log_ratios), config.embedding), np.float32)
        weights[name][:, 0] = log_ratios
    model = ToxicityModel(vocabulary, weights, config.window, config.stride)
    ids_by_class = [
        np.flatnonzero((labels == label) & (words.counts > 0))
        for label in (False, True)
    ]
    if not all(map(len, ids_by_class)):
        weights["heads"][:], weights["offset"][:] = 0, (
            10 if len(ids_by_class[1]) else -10
        )
        return model

    lookup = vocabulary.spell(words.distinct)
    optimizer = recurrent.Adam(weights, config.decay)
    targets = np.repeat([0, 1], config.batch // 2)
    sample_weights = np.where(targets, prior, 1 - prior) / (config.batch // 2)
    for step in range(config.steps):
        text_ids = np.concatenate(
            [rng.choice(ids, config.batch // 2) for ids in ids_by_class]
        )
        _, starts = model.worst_windows(words, lookup, text_ids)
        codes, inputs, mask = model.inputs(words, lookup, text_ids, starts)
        weight_grads, input_grads = recurrent.gradients(
            weights,
            inputs,
            mask,
            lambda logits: sample_weights * (recurrent.sigmoid(logits) - targets),
        )
        weight_grads |= lookup.gradients(weights, codes, input_grads.mT[mask])
        optimizer.step(weight_grads, config.rate * (1 - step / config.steps))
    return model


def _sample_documents(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample each class in hash order, up to the document and byte limits.

    Within a class, documents are deduplicated on their two smallest shingle hashes.
    """

    def add_signatures(chunk: pa.RecordBatch) -> dict:
        signatures = [
            hashes[:2].tobytes() for hashes in shingle_hashes(chunk["text"], 5)
        ]
        return {**dict(zip(chunk.column_names, chunk.columns)), "signature": signatures}

    hashed = labels.withColumn(
        "turn", F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("bigint"))
    )
    clean, toxic = (
        hashed.where(predicate).orderBy("turn").limit(config.sample_documents)
        for predicate in ("!toxic", "toxic")
    )
    sampled = texts.join(F.broadcast(checkpoint(clean.union(toxic))), "doc_id")
    unique_docs = sampled.groupBy("turn", "toxic").agg(F.max("text").alias("text"))
    with_signatures = checkpoint(
        map_texts(
            unique_docs,
            add_signatures,
            "turn bigint, toxic boolean, text string, signature binary",
        )
    )
    deduplicated = with_signatures.groupBy("toxic", "signature").agg(
        F.min("turn").alias("turn"),
        F.min_by(F.octet_length("text"), "turn").alias("bytes"),
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("turn"))
    eligible = deduplicated.where(F.col("bytes") <= config.sample_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    selected_keys = eligible.where(F.col("so_far") <= config.sample_bytes).select(
        "turn"
    )
    return (
        with_signatures.join(F.broadcast(selected_keys), "turn")
        .drop("signature")
        .toArrow()
        .sort_by("turn")
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(from_bytes(*normalize_letters(texts), pa.large_string()))


def _character_ngrams(
    distinct_words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and integer-encoded byte n-grams of the space-padded words for each length in `GRAM_BYTES`."""
    content, offsets = flatten_bytes(distinct_words)
    padded = np.concatenate(
        [np.insert(content, offsets, ord(" ")), np.zeros(8, np.uint8)]
    )
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    for length in GRAM_BYTES:
        counts = np.maximum(np.diff(offsets) + 3 - length, 0)
        starts = span_positions(offsets[:-1] + np.arange(len(distinct_words)), counts)
        yield span_ids(counts), byte_windows[starts] & np.uint64(256**length - 1)


def _choose_vocabulary(
    words: Words, labels: np.ndarray, config: TrainingConfig
) -> tuple[Vocabulary, dict]:
    """Return the vocabulary and the toxic-to-clean log frequency ratios used to initialize its embeddings."""
    doc_freqs = np.zeros((2, len(words.distinct)))
    for label, start, stop in zip(labels.astype(int), words.bounds, words.bounds[1:]):
        doc_freqs[label, words.codes[start:stop]] += 1
    class_fractions = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)

    def select_features(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(counts[1] > 1)
        # Under the null hypothesis, the largest G statistic among n features is about 2 ln n.
        counts = counts[:, candidates]
        threshold = 2 * np.log1p(len(candidates))
        g_statistic = 2 * (
            counts
            * np.log(np.maximum(counts, 1) / (class_fractions * counts.sum(axis=0)))
        ).sum(axis=0)
        clean_rate, toxic_rate = counts / class_fractions + 1
        selected = np.flatnonzero(
            (g_statistic >= threshold) & (toxic_rate >= MIN_RATIO * clean_rate)
        )
        selected = selected[
            np.argsort(-g_statistic[selected], kind="stable")[: config.telling_features]
        ]
        return candidates[selected], np.log(toxic_rate / clean_rate)[selected]

    ngrams, ngram_log_ratios = [], []
    for word_ids, values in _character_ngrams(words.distinct):
        codes, distinct_ngrams = pd.factorize(values)
        selected, log_ratios = select_features(
            np.stack([np.bincount(codes, counts[word_ids]) for counts in doc_freqs])
        )
        ngrams.append(distinct_ngrams[selected])
        ngram_log_ratios.append(log_ratios)
    selected, log_ratios = select_features(doc_freqs)
    frequent = np.setdiff1d(
        np.argsort(-doc_freqs.sum(axis=0), kind="stable")[: config.context_words],
        selected,
    )
    vocab_words = words.distinct.take(np.concatenate([selected, frequent])).to_pylist()
    initial_log_ratios = {
        "words": np.pad(log_ratios, (0, len(frequent) + 1)),
        "grams": np.concatenate(ngram_log_ratios) / 4,
    }
    return Vocabulary(tuple(vocab_words), np.concatenate(ngrams)), initial_log_ratios
