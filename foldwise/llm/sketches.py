"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foldwise.llm.texts import Words, span_offsets, span_ids, span_positions

_EMPTY = np.uint64(2**64 - 1)
_ROUND_BITS = 16
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded bijective hash to unsigned 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN % 2**64)
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` words, with ASCII letters lowercased.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingles`."""
    words = Words.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that a short one yields a single shingle without reading into the next text.
    starts = span_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[span_positions(starts[:-1], words.counts)] = hashes[words.codes]
    combined = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        combined *= np.uint64(_GOLDEN)
        combined += padded[offset : offset + len(combined)]
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(combined[start : start + count])
        for start, count in zip(starts.tolist(), n_shingles.tolist())
    ]


def fast_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Return one sketch of `size` coordinates per set.

    The probability that two sketches match at a coordinate equals the Jaccard similarity of their sets.

    Each of the first `size` rounds hashes every element to a bin with a new seed. Each of the next `size` rounds
    assigns all elements to one bin, a different one per round, so no bin stays empty. A bin keeps the minimum value
    from its earliest round. A set stops once its bins are full, after an expected O(n + size log size) hash
    evaluations, and the number of matches obeys the same Chernoff bounds as with independent hashes.
    """
    sketches = np.full((len(sets), size), _EMPTY)
    elements = np.concatenate(sets)
    set_ids = span_ids([len(members) for members in sets])
    active_ids = np.arange(len(sets))
    is_active = np.ones(len(sets), bool)
    for round_idx in range(2 * size):
        if not len(elements):
            break
        hashes = hash_uint64(elements, round_idx)
        bins = (
            ((hashes & 0xFFFFFFFF) * np.uint64(size) >> 32).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        values = hashes >> _ROUND_BITS | np.uint64(round_idx << (64 - _ROUND_BITS))
        np.minimum.at(sketches.reshape(-1), set_ids * size + bins, values)
        is_active[active_ids] = (sketches[active_ids] == _EMPTY).any(axis=1)
        element_mask = is_active[set_ids]
        elements = elements[element_mask]
        set_ids = set_ids[element_mask]
        active_ids = np.flatnonzero(is_active)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per sketch and band. Sketches that match on a whole band share its key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = hash_uint64(keys) + coordinates
    return keys.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
