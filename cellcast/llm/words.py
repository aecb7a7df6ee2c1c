"""Tokenize batches of texts into words, lines and word n-grams, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellcast.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TextUnits(NamedTuple):
    """Hashes and lengths of text units (words or lines) in order, and the unit count per text."""

    hashes: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts into words on ASCII whitespace, lowercasing A-Z."""
    return _hash_units(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_lines(texts: pa.Array) -> TextUnits:
    """Split texts into non-empty lines."""
    return _hash_units(pc.split_pattern(texts, "\n"))


def counts_to_text_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index within the batch of the text that each unit belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def hash_word_ngrams(
    words: TextUnits, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the n-gram count per text.

    A text with fewer than `ngram_size` words yields one n-gram, or none if it has no words.
    """
    padding = ngram_size - 1
    offsets = lengths_to_offsets(words.counts + padding)
    padded_hashes = np.zeros(offsets[-1] + padding, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
    ngram_counts = np.maximum(words.counts - padding, words.counts > 0)
    return mix64(ngram_hashes[concat_ranges(offsets[:-1], ngram_counts)]), ngram_counts


def _hash_units(units: pa.ListArray) -> TextUnits:
    encoded = pc.dictionary_encode(units.flatten())
    distinct_units = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_units), np.uint64, len(distinct_units)
    )
    codes = encoded.indices.to_numpy()
    sizes = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    is_non_empty = sizes > 0
    counts = np.diff(lengths_to_offsets(is_non_empty)[units.offsets.to_numpy()])
    return TextUnits(hashes[codes[is_non_empty]], sizes[is_non_empty], counts)
