"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, after
an escape from each longer one, using method C escape probabilities and full exclusion. The statistics are frozen
during scoring, so a text's code length is an exact sum over its bytes. The predicted language is the one with the
shortest code length.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.texts import (
    select_id_and_text,
    normalize_letters,
    map_texts,
    span_ids,
)
from foldwise.runtime import (
    broadcast_model,
    check_model_bytes,
    checkpoint,
    collect_at_most,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
MAX_ORDER = 6
_BYTES_AT_ONCE = 2**21
_NODE_BYTES = 16

# A byte n-gram is packed into an integer: a leading 1 bit, then the bytes, with the last byte least significant.
# So `gram >> 8` is the context of its last byte, and 1 is the empty context. Texts are left-padded with zero bytes.


def _last(grams: np.ndarray, length) -> np.ndarray:
    """Return the suffix of `length` bytes of each packed n-gram."""
    leading_bit = 1 << 8 * length
    return grams & (leading_bit - 1) | leading_bit


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: code lengths in bits for each observed byte in context and each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, grams: np.ndarray, counts: np.ndarray, masses: np.ndarray | None = None
    ) -> "ContextTree":
        """Build a tree from sorted byte n-grams and their counts. Every suffix of each n-gram must also be present.

        If n-grams were pruned, `masses` gives the unpruned context mass (total count plus distinct bytes) for each
        remaining n-gram. These then keep their exact probabilities, and the pruned probability goes to the escape.
        """
        contexts, first_idx, context_idx = np.unique(
            grams >> 8, return_index=True, return_inverse=True
        )
        n_distinct = np.bincount(context_idx)
        total = np.bincount(context_idx, counts)
        mass = total + n_distinct if masses is None else masses[first_idx]
        # An escape excludes this context's bytes from the next shorter context. That only reduces the mass there,
        # regardless of the next byte, so the saving is included in the escape cost. The empty context falls back to
        # a uniform distribution over bytes.
        depth = np.searchsorted(1 << 8 * np.arange(1, MAX_ORDER + 2), contexts, "right")
        backoff_idx = np.searchsorted(
            contexts, _last(contexts, np.maximum(depth - 1, 0))
        )
        excluded = np.bincount(
            context_idx,
            counts[np.searchsorted(grams, _last(grams, depth[context_idx]))],
        )
        remaining = np.where(
            depth > 0, 1 - excluded / mass[backoff_idx], 1 - n_distinct / 256
        )
        return cls(
            grams,
            -np.log2(counts / mass[context_idx]),
            contexts,
            -np.log2((mass - total) / mass / remaining),
        )

    @cached_property
    def _indexes(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(self.grams), pd.Index(self.contexts)

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte given the preceding `order` bytes."""
        seen_grams, seen_contexts = self._indexes
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _last(grams[pending], length)
            gram_idx = seen_grams.get_indexer(suffixes)
            bits[pending[gram_idx >= 0]] += self.gram_bits[gram_idx[gram_idx >= 0]]
            pending = pending[gram_idx < 0]
            context_idx = seen_contexts.get_indexer(suffixes[gram_idx < 0] >> 8)
            bits[pending[context_idx >= 0]] += self.escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all learned languages, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for offsets, grams in _iter_ngrams(texts, self.order):
            codes, unique_grams = pd.factorize(grams)
            non_empty = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits = np.where(
                    unique_grams & 0xFF, tree.bits(unique_grams, self.order), 0
                )
                lengths[non_empty, lang_idx] += np.add.reduceat(
                    bits[codes], offsets[non_empty]
                )
        return lengths


def fit_languages(
    labelled: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageModel:
    """Fit a model by counting contexts of up to `order` bytes across all `(text, lang)` rows.

    By default the model keeps every count, and `SizeLimitError` is raised if it is too large to broadcast. For a
    smaller model, set `max_nodes`, which is split equally among the languages. A language over its share has its
    rarest n-grams pruned, and their bytes are encoded in shorter contexts. Rows with a null language or no letters
    are ignored. Duplicate rows are counted each time they occur.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    train_df = labelled.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    partial_counts = map_texts(
        train_df,
        partial(_count_ngrams, order=order),
        "lang string, gram bigint, count bigint",
    )
    total = F.sum("count").alias("count")
    leading_bits = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.explode(
        F.array(
            *(F.col("gram").bitwiseAND(bit - 1).bitwiseOR(bit) for bit in leading_bits)
        )
    )
    gram_counts = partial_counts.groupBy("lang", "gram").agg(total)
    nodes = checkpoint(
        gram_counts.select("lang", suffixes.alias("gram"), "count")
        .groupBy("lang", "gram")
        .agg(total)
    )

    node_counts = dict(
        collect_at_most(nodes.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    if max_nodes is None:
        check_model_bytes(
            _NODE_BYTES * sum(node_counts.values()),
            "context trees; lower the order or give max_nodes",
        )
    else:
        nodes = _prune_ngrams(nodes, max_nodes // max(len(node_counts), 1))
    node_table = nodes.toArrow()

    def build_tree(lang: str) -> ContextTree:
        lang_nodes = (
            node_table.filter(pc.field("lang") == lang)
            .drop_columns("lang")
            .sort_by("gram")
        )
        return ContextTree.from_counts(
            *(column.to_numpy() for column in lang_nodes.columns)
        )

    return LanguageModel(
        order, {lang: build_tree(lang) for lang in sorted(node_counts)}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each input row, returning `(doc_id, lang_pred, score, bits)`.

    `score` is the language's posterior probability under a uniform prior, and `bits` is its code length. Ties are
    broken alphabetically. Texts are never truncated. If a text is null or has no letters, or the model has no
    languages, the prediction is `und` with score 0 and null bits. Duplicate rows and null ids get no special
    handling, and empty input produces an empty result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    labels = np.array([*model.trees, UNDETERMINED], object)

    def predict_batch(chunk: pa.RecordBatch) -> dict:
        is_scorable = _has_letter(chunk["text"]).to_numpy(zero_copy_only=False) & (
            len(labels) > 1
        )
        lengths = np.column_stack(
            [
                model_broadcast.value.code_lengths(chunk["text"]),
                np.where(is_scorable, np.inf, -1),
            ]
        )
        min_lengths = lengths.min(axis=1)
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": labels[lengths.argmin(axis=1)],
            "score": is_scorable / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            "bits": pa.array(min_lengths, mask=~is_scorable),
        }

    return map_texts(
        select_id_and_text(docs),
        predict_batch,
        "doc_id bigint, lang_pred string, score double, bits double",
    )


def _prune_ngrams(nodes: DataFrame, max_per_lang: int) -> DataFrame:
    """Keep up to `max_per_lang` of each language's most frequent n-grams, with their unpruned context `mass`."""
    count_bucket = F.floor(4 * F.log2("count")).alias("grade")
    histogram = nodes.groupBy("lang", count_bucket).agg(
        F.count("*").alias("nodes"), F.min("count").alias("count")
    )
    cumulative = histogram.withColumn(
        "held", F.sum("nodes").over(Window.partitionBy("lang").orderBy(F.desc("count")))
    )
    thresholds = (
        cumulative.where(F.col("held") <= max_per_lang)
        .groupBy("lang")
        .agg(F.min("count").alias("floor"))
    )
    mass = F.sum(F.col("count") + 1).over(
        Window.partitionBy("lang", F.shiftright("gram", 8))
    )
    top_nodes = (
        nodes.withColumn("mass", mass)
        .join(F.broadcast(checkpoint(thresholds)), "lang")
        .where("count >= floor")
    )
    return top_nodes.select("lang", "gram", "count", "mass")


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per size-limited block, the text offsets and the n-gram of `order` + 1 bytes ending at each byte."""
    data, offsets = normalize_letters(texts)
    stream = np.insert(data, np.repeat(offsets[:-1], order + 1), 0)
    starts = offsets + (order + 1) * np.arange(len(offsets))
    is_space = stream == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    stream = np.delete(stream, extra_spaces)
    starts = starts - np.searchsorted(extra_spaces, starts)
    for block_start in range(order, len(stream), _BYTES_AT_ONCE):
        block_end = min(block_start + _BYTES_AT_ONCE, len(stream))
        grams = np.ones(block_end - block_start, np.int64)
        for lag in range(order, -1, -1):
            grams <<= 8
            grams |= stream[block_start - lag : block_end - lag]
        yield starts.clip(block_start, block_end) - block_start, grams


def _count_ngrams(chunk: pa.RecordBatch, order: int) -> dict:
    chunk = chunk.filter(_has_letter(chunk["text"]))
    labels = [None]
    grams = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for lang in chunk["lang"].unique():
        for _, block in _iter_ngrams(
            chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
        ):
            codes, unique_grams = pd.factorize(block)
            in_text = (unique_grams & 0xFF) != 0
            labels.append(lang.as_py())
            grams.append(unique_grams[in_text])
            counts.append(np.bincount(codes)[in_text])
    languages = pa.array(labels, pa.string()).take(
        span_ids([len(part) for part in grams])
    )
    return {
        "lang": languages,
        "gram": np.concatenate(grams),
        "count": np.concatenate(counts),
    }
