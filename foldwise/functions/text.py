"""Cleaning, tokenising and stemming free text."""

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.stemmer import stem
from foldwise.runtime import ship_package

# Unicode whitespace and the four ASCII separator control characters.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Replacements applied to lowercased text, in order: tags, URLs, email addresses, numbers and dollar signs.
# The email pattern only matches from the start of a word, which keeps the scan linear on very long words.
MASKS = (
    (r"<[^<>]+>", " "),
    (rf"https?://[^{SPACE}]*", "httpaddr"),
    (rf"(?<![^{SPACE}])[^{SPACE}]+@[^{SPACE}]+", "emailaddr"),
    (r"\p{Nd}+", "number"),
    (r"\$+", "dollar"),
)

_cached_stem = lru_cache(maxsize=2**17)(stem)


def words(text: Column | str) -> Column:
    """Lowercase, mask and tokenise the text, keeping only the letters a to z in each word."""
    masked = F.lower(text)
    for pattern, replacement in MASKS:
        masked = F.regexp_replace(masked, pattern, replacement)
    return F.regexp_extract_all(
        F.regexp_replace(masked, f"[^a-z{SPACE}]+", ""), F.lit("[a-z]+"), 0
    )


def stems(tokens: Column | str) -> Column:
    """Stem each word in an array column, preserving order.

    Each Arrow batch is dictionary-encoded and only its distinct words are stemmed, so Python never processes
    the whole corpus, and frequent words cause neither a shuffle nor skew.
    """
    ship_package(SparkSession.active())
    return F.arrow_udf(_stem_lists, "array<string>")(tokens)


def _stem_lists(lists: pa.Array) -> pa.Array:
    encoded = lists.flatten().dictionary_encode()
    dictionary_stems = pa.array(
        map(_cached_stem, encoded.dictionary.to_pylist()), pa.string()
    )
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pa.ListArray.from_arrays(
        offsets, dictionary_stems.take(encoded.indices), mask=lists.is_null()
    )


def terms(text: Column | str) -> Column:
    """Extract the terms that text models count: stems of two or more letters."""
    return F.filter(stems(words(text)), lambda term: F.length(term) > 1)
