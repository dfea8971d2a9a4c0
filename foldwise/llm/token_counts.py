"""Count tokens under a unigram language model (Kudo, 2018), using a trie to share Viterbi scores across prefixes.

A pre-token is a word prefixed with `WORD_MARK`. The best segmentation of a prefix is independent of what follows,
so the distinct pre-tokens of a chunk are inserted into a trie and each node's forward score is computed once for
all pre-tokens with that prefix. Each pre-token's terminal node stores its token count, and the counts are summed
per document. No shuffle is needed and tokens are never materialized.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from foldwise.llm.texts import (
    Words,
    span_offsets,
    select_id_and_text,
    map_texts,
    span_ids,
    span_positions,
)
from foldwise.runtime import broadcast_model

WORD_MARK = "▁"
UNITS_PER_NAT = 10_000
_UNKNOWN_PENALTY = 10
# The trie is built level by level, so pre-tokens longer than `_TRIE_DEPTH` are scored individually. Up to that depth,
# a path's token count can be packed into the bits below its cost, and a code point into the bits below a node id.
_TRIE_DEPTH = 256
_COUNT_BITS = 11
_CHARACTER_BITS = 21
_NO_PIECE = 2**61


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model whose piece costs are negative log probabilities, scaled to integers so that sums are exact.

    An out-of-vocabulary character costs more than any piece. It counts as one token per byte with `byte_fallback`,
    and otherwise as one unknown token. Ties are broken in favour of the segmentation with the fewest tokens.
    """

    costs: dict[str, int]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the pieces from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers giving the merge order, so BPE piece
        probabilities are estimated from rank using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.vocab_size())
            if not any(is_special(i) for is_special in special_checks)
        ]
        nats = -np.array([processor.get_score(i) for i in ids])
        if (nats == np.round(nats)).all():
            ranks = np.arange(1, len(ids) + 1)
            nats = np.log(ranks) + math.log(np.sum(1 / ranks))
        costs = dict(
            zip(
                map(processor.id_to_piece, ids),
                np.round(nats * UNITS_PER_NAT).astype(int).tolist(),
            )
        )
        return cls(costs, any(map(processor.is_byte, range(processor.vocab_size()))))

    def score(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and token count of each non-empty pre-token's best segmentation."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        code_points = np.frombuffer("".join(pretokens).encode("utf-32-le"), "<u4")
        packed_scores = self._walk_trie(
            code_points, span_offsets(lengths), np.flatnonzero(lengths <= _TRIE_DEPTH)
        )
        costs, counts = np.divmod(packed_scores, 2**_COUNT_BITS)
        for i in np.flatnonzero(lengths > _TRIE_DEPTH):
            costs[i], counts[i] = self._walk_chain(pretokens[i])
        return costs, counts

    @cached_property
    def _unknown_cost(self) -> int:
        return max(self.costs.values(), default=0) + _UNKNOWN_PENALTY * UNITS_PER_NAT

    @cached_property
    def _states(self) -> dict[str, int]:
        """The state id of every piece prefix, with 0 for the empty prefix."""
        prefixes = {""} | {
            piece[:stop] for piece in self.costs for stop in range(1, len(piece) + 1)
        }
        return {prefix: state for state, prefix in enumerate(sorted(prefixes))}

    @cached_property
    def _automaton(self) -> tuple[pd.Index, np.ndarray]:
        """Each state's incoming transition (previous state and character) and the weight of the piece ending there."""
        transitions = [
            self._states[text[:-1]] << _CHARACTER_BITS | ord(text[-1]) if text else -1
            for text in self._states
        ]
        weights = [
            self.costs[text] << _COUNT_BITS | 1 if text in self.costs else _NO_PIECE
            for text in self._states
        ]
        return pd.Index(transitions), np.array(weights)

    def _unknown_tokens(self, code_point):
        return 1 + self.byte_fallback * (
            1 * (code_point > 0x7F) + (code_point > 0x7FF) + (code_point > 0xFFFF)
        )

    def _walk_trie(
        self, code_points: np.ndarray, offsets: np.ndarray, active_ids: np.ndarray
    ) -> np.ndarray:
        """Build the trie of the `active_ids` pre-tokens level by level and return their packed terminal scores.

        Each node tracks its best `score` and its partial piece matches. A match has an automaton `state` and a
        `prefix_score`, the best score before the piece began. `match_offsets` delimits each node's matches.
        """
        transitions, weights = self._automaton
        final_scores = np.zeros(len(offsets) - 1, np.int64)
        node = np.zeros_like(active_ids)
        position = offsets[active_ids]
        score = np.array([0])
        state = np.array([0])
        prefix_score = np.array([0])
        match_offsets = np.array([0, 1])
        while len(active_ids):
            node, edges = pd.factorize(node << _CHARACTER_BITS | code_points[position])
            parent, code_point = np.divmod(edges, 2**_CHARACTER_BITS)
            match_counts = np.diff(match_offsets)[parent]
            match_node = span_ids(match_counts)
            parent_match = span_positions(match_offsets[parent], match_counts)
            state = transitions.get_indexer(
                state[parent_match] << _CHARACTER_BITS | code_point[match_node]
            )
            valid = np.flatnonzero(state > 0)
            match_node = match_node[valid]
            state = state[valid]
            prefix_score = prefix_score[parent_match[valid]]
            score = (
                score[parent]
                + (self._unknown_cost << _COUNT_BITS)
                + self._unknown_tokens(code_point)
            )
            np.minimum.at(score, match_node, prefix_score + weights[state])

            match_offsets = span_offsets(np.bincount(match_node, minlength=len(edges)))
            state = np.insert(state, match_offsets[1:], 0)
            prefix_score = np.insert(prefix_score, match_offsets[1:], score)
            match_offsets += np.arange(len(match_offsets))
            position = position + 1
            is_finished = position == offsets[active_ids + 1]
            final_scores[active_ids[is_finished]] = score[node[is_finished]]
            active_ids = active_ids[~is_finished]
            node = node[~is_finished]
            position = position[~is_finished]
        return final_scores

    def _walk_chain(self, pretoken: str) -> tuple[int, int]:
        """Run the same Viterbi recurrence on a single pre-token, storing scores only for unprocessed positions."""
        best_scores = {0: (0, 0)}
        for start, character in enumerate(pretoken):
            cost, count = best_scores.pop(start)
            candidates = [
                (
                    start + 1,
                    (
                        cost + self._unknown_cost,
                        count + self._unknown_tokens(ord(character)),
                    ),
                )
            ]
            stop = start + 1
            while (
                stop <= len(pretoken)
                and (piece := pretoken[start:stop]) in self._states
            ):
                if piece in self.costs:
                    candidates.append((stop, (cost + self.costs[piece], count + 1)))
                stop += 1
            for stop, candidate in candidates:
                best_scores[stop] = min(best_scores.get(stop, candidate), candidate)
        return best_scores[len(pretoken)]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return `(doc_id, n_pretokens, n_tokens, log_probability)` for each input row's most likely segmentation.

    Words are split on ASCII whitespace and are not normalized; whitespace adds no cost beyond the next word's
    `WORD_MARK`. Texts and words are never truncated. A text that is null or has no words has zero tokens. Duplicate
    rows and null ids are counted like any other row, and empty input returns no rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"])
        costs, counts = model_broadcast.value.score(
            [WORD_MARK + word for word in words.spellings()]
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_pretokens": words.counts,
            "n_tokens": words.totals(counts),
            "log_probability": -words.totals(costs) / UNITS_PER_NAT,
        }

    schema = (
        "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_probability double"
    )
    return map_texts(select_id_and_text(docs), count_chunk_tokens, schema)
