"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from cellcast.llm.arrays import slice_by_bytes, flatten_bytes
from cellcast.llm.words import (
    TextUnits,
    counts_to_text_indices,
    split_lines,
    split_words,
    hash_word_ngrams,
)

_SLICE_BYTES = 2 << 20

# High bits of the sort key reserved for the text index. Every index in a slice fits in this width.
_TEXT_INDEX_BITS = 24

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "pauses": b",:;",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()<>[]{}",
    "symbols": b"#$%&*+-/=@\\^_`|~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of finite features per text in a non-empty array. Empty text yields all zeros."""
    slice_statistics = (
        compute_named_statistics(texts[rows])
        for rows in slice_by_bytes(texts, _SLICE_BYTES)
    )
    return np.vstack(
        [np.column_stack(list(columns.values())) for columns in slice_statistics]
    )


def compute_named_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the columns of `compute_text_statistics`, keyed by feature name."""
    words = split_words(texts)
    lines = split_lines(texts)
    mean_word_length = _mean_per_text(words, words.sizes)
    word_length_variance = (
        _mean_per_text(words, words.sizes.astype(float) ** 2) - mean_word_length**2
    )
    statistics = {
        **_compute_byte_statistics(texts),
        "words": words.counts,
        "mean_word_length": mean_word_length,
        "word_length_spread": np.sqrt(np.maximum(word_length_variance, 0)),
        "single_character_words": _mean_per_text(words, words.sizes == 1),
        "short_words": _mean_per_text(words, (words.sizes == 2) | (words.sizes == 3)),
        "long_words": _mean_per_text(words, words.sizes > 20),
        "lines": lines.counts,
        "mean_line_length": _mean_per_text(lines, lines.sizes),
        "short_lines": _mean_per_text(lines, lines.sizes < 30),
    }
    hashed_units = {
        "word": (words.hashes, words.counts),
        "word_pair": hash_word_ngrams(words, 2),
        "phrase": hash_word_ngrams(words, 5),
        "line": (lines.hashes, lines.counts),
    }
    for name, (hashes, counts) in hashed_units.items():
        statistics[f"repeated_{name}s"], statistics[f"top_{name}"] = (
            _compute_repetition_ratios(hashes, counts)
        )
    return statistics


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.diff(offsets)
    divisors = np.maximum(sizes, 1)
    frequencies = counts / divisors[:, None]
    return {
        "bytes": sizes,
        "entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            name: counts[:, list(byte_values)].sum(1) / divisors
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _mean_per_text(units: TextUnits, values: np.ndarray) -> np.ndarray:
    totals = np.bincount(
        counts_to_text_indices(units.counts), values, len(units.counts)
    )
    return totals / np.maximum(units.counts, 1)


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of units that repeat any earlier unit and the most frequent one."""
    keys = (
        counts_to_text_indices(counts).astype(np.uint64) << (64 - _TEXT_INDEX_BITS)
        | hashes >> _TEXT_INDEX_BITS
    )
    unique_keys, occurrences = np.unique(keys, return_counts=True)
    is_repeated = occurrences > 1
    text_indices = (unique_keys[is_repeated] >> (64 - _TEXT_INDEX_BITS)).astype(int)
    repeats = occurrences[is_repeated] - 1
    max_repeats = np.zeros(len(counts), int)
    np.maximum.at(max_repeats, text_indices, repeats)
    divisors = np.maximum(counts, 1)
    return (
        np.bincount(text_indices, repeats, len(counts)) / divisors,
        max_repeats / divisors,
    )
