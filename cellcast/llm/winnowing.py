"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from cellcast.llm.arrays import mix64, lengths_to_offsets
from cellcast.llm.tables import sanitize_text

FINGERPRINT_TYPE = "struct<hashes: array<long>, positions: array<int>>"

_HASH_BASE = 0x9E3779B97F4A7C15

# Texts are processed in chunks small enough to pack a position and a 48-bit hash into 64 bits.
_POSITION_BITS = 16
_CHUNK_SIZE = 1 << _POSITION_BITS


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum of every `window` consecutive hashes of `gram` code points each.

    Ties go to the rightmost hash. Two texts with a common substring of `guarantee` code points
    share a hash positioned within it, and substrings shorter than `gram` are never matched.
    """

    gram: int = 20
    window: int = 31

    def __post_init__(self):
        if min(self.gram, self.window) < 1 or 2 * self.guarantee > _CHUNK_SIZE:
            raise ValueError(
                f"Gram and window must be positive and span at most {_CHUNK_SIZE // 2}."
            )

    @property
    def guarantee(self) -> int:
        """The minimum length at which a common substring is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprint(self, column: str = "text") -> Column:
        """Return a text column's selected `hashes` and their ascending `positions` in code points.

        Null or empty text has no hashes. Text shorter than an n-gram is treated as one n-gram, and
        text shorter than a window as one window. Long texts are not truncated. Identical texts get
        identical fingerprints.
        """

        def winnow(texts: pa.Array) -> pa.Array:
            power_tables = _compute_powers(_HASH_BASE), _compute_powers(
                pow(_HASH_BASE, -1, 2**64)
            )
            hashes, positions = zip(
                *(self._marks(text.as_py(), *power_tables) for text in texts)
            )
            offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
            list_arrays = [
                pa.ListArray.from_arrays(offsets, np.concatenate(values).astype(dtype))
                for values, dtype in ((hashes, np.int64), (positions, np.int32))
            ]
            return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

        return arrow_udf(winnow, FINGERPRINT_TYPE)(sanitize_text(column))

    def _marks(
        self, text: str, powers: np.ndarray, inverse_powers: np.ndarray
    ) -> np.ndarray:
        """Return a two-row array of the selected hashes and their positions."""
        chunk_results = [np.zeros((2, 0), np.int64)]
        overlap, last_position = self.guarantee - 1, -1
        for start in range(
            0, max(len(text) - overlap, bool(text)), _CHUNK_SIZE - overlap
        ):
            code_points = np.frombuffer(
                text[start : start + _CHUNK_SIZE].encode("utf-32-le"), "<u4"
            )
            ngram_hashes = _rolling_hashes(
                code_points, min(self.gram, len(code_points)), powers, inverse_powers
            )
            positions = _window_minima(
                ngram_hashes, min(self.window, len(ngram_hashes))
            )
            new_positions = positions[positions + start > last_position]
            chunk_results.append(
                np.array(
                    [ngram_hashes[new_positions].view(np.int64), new_positions + start]
                )
            )
            last_position = positions[-1] + start
        return np.concatenate(chunk_results, axis=1)


DEFAULT_WINNOWING = Winnowing()


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left_hashes, right_hashes = (
        array_distinct(fingerprint["hashes"]) for fingerprint in (left, right)
    )
    shared_count = size(array_intersect(left_hashes, right_hashes))
    return coalesce(
        try_divide(shared_count, size(left_hashes) + size(right_hashes) - shared_count),
        lit(1.0),
    )


def shared_positions(left: Column, right: Column) -> Column:
    """Return the first position in `left` and `right` of each hash the fingerprints share."""

    def first_position(fingerprint: Column, hash_value: Column) -> Column:
        return element_at(
            fingerprint["positions"],
            array_position(fingerprint["hashes"], hash_value).cast("int"),
        )

    return transform(
        array_intersect(left["hashes"], right["hashes"]),
        lambda hash_value: struct(
            first_position(left, hash_value).alias("left"),
            first_position(right, hash_value).alias("right"),
        ),
    )


def compare_texts(
    df: DataFrame,
    other_columns: Mapping[str, str],
    winnowing: Winnowing = DEFAULT_WINNOWING,
) -> DataFrame:
    """Compare each row's `text` with `other_columns`, a mapping of names to text columns.

    Adds `fingerprint`, plus `<name>_fingerprint` and the Jaccard similarity `near_<name>` for each
    name, overwriting existing columns with those names. All rows are preserved, including
    duplicates, and no shuffle is needed. Empty input returns no rows.
    """
    source_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": c for name, c in other_columns.items()
    }
    fingerprinted_df = df.withColumns(
        {name: winnowing.fingerprint(c) for name, c in source_columns.items()}
    )
    text_fingerprint = col("fingerprint")
    return fingerprinted_df.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                text_fingerprint, col(f"{name}_fingerprint")
            )
            for name in other_columns
        }
    )


def _compute_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_CHUNK_SIZE, base, np.uint64))


def _rolling_hashes(
    code_points: np.ndarray,
    ngram_size: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> np.ndarray:
    """Compute 48-bit Karp-Rabin hashes of all n-grams from rescaled prefix sum differences."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[: len(code_points)], out=prefix_sums[1:])
    ngram_sums = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    return mix64(ngram_sums * inverse_powers[: len(ngram_sums)]) >> _POSITION_BITS


def _window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the deduplicated positions of each sliding window's rightmost minimum."""
    max_position = _CHUNK_SIZE - 1
    keys = hashes << _POSITION_BITS | max_position - np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    is_new_minimum = np.ones(len(keys), bool)
    is_new_minimum[1:] = keys[1:] != keys[:-1]
    return max_position - (keys[is_new_minimum] & max_position).astype(np.int64)
