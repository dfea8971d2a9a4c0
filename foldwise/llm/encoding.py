"""Encode texts as token ids using a `tokenizers` file, without adding special tokens."""

import re
from array import array
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foldwise.llm.texts import Words, span_offsets, flatten_bytes, from_bytes

_REMEMBERED_WORDS, _REMEMBERED_BYTES = 2**18, 64
# End of the Latin, Greek and Cyrillic Unicode blocks. No two of their letters compose under normalization.
_ALPHABETS_END = 0x530


class Encoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "H" if max(self.tokenizer.get_vocab().values()) < 2**16 else "I"
        )

    def encode(self, texts: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. `cache` may store results for later calls."""
        token_ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.concatenate(token_ids).astype(self.id_type), span_offsets(
            [len(ids) for ids in token_ids]
        )


class WordEncoder(Encoder):
    """Produces the same ids several times faster for tokenizers that drop whitespace and isolate runs of letters.

    Each distinct word is encoded once and cached. Alphabetic words go directly to the tokenizer's model, after the
    character mapping that its normalizer and pre-tokenizer would apply, so added tokens must not be alphabetic.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._spellings = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            normalized = self.tokenizer.normalizer.normalize_str(f"a{letter}a")
            pre_tokens = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if len(pre_tokens) == 1:
                self._spellings[ord(letter)] = pre_tokens[0][0][1:-1]
        self._letters = re.compile(f"[{''.join(map(chr, self._spellings))}]+")
        reserved = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = np.isin(
            np.arange(256), [ord(char) for char in punctuation if char not in reserved]
        )

    def encode(self, texts: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_separate_punctuation(texts, self._is_mark))
        encoded = pa.array(
            self._encode_words(words.spellings(), cache), pa.large_binary()
        )
        data, offsets = flatten_bytes(encoded.take(words.codes))
        return data.view(self.id_type), offsets[words.bounds] // self.id_type.itemsize

    def _encode_words(self, words: list[str], cache: dict[str, bytes]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        encoded = list(map(cache.get, words))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[i]
            if self._letters.fullmatch(word):
                ids = [token.id for token in tokenize(word.translate(self._spellings))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            encoded[i] = array(self.id_type.char, ids).tobytes()
            if len(cache) < _REMEMBERED_WORDS and len(encoded[i]) <= _REMEMBERED_BYTES:
                cache[word] = encoded[i]
        return encoded


def _separate_punctuation(texts: pa.Array, is_punctuation: np.ndarray) -> pa.Array:
    """Insert a space before punctuation that follows an ASCII letter, so it does not create a new distinct word."""
    data, offsets = flatten_bytes(texts)
    indices = np.flatnonzero(is_punctuation.take(data[1:])) + 1
    prev_lower = data[indices - 1] | 0x20
    indices = indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    return from_bytes(
        np.insert(data, indices, ord(" ")),
        offsets + np.searchsorted(indices, offsets),
        pa.large_string(),
    )
