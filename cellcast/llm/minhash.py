"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cellcast.llm.arrays import mix64, lengths_to_offsets
from cellcast.llm.words import split_words, hash_word_ngrams

_SHINGLES_PER_BATCH = 1024

# The probability of underestimating similarity by this many standard deviations is about 1e-7.
_MARGIN_STDDEVS = 6


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    hashes, counts = hash_word_ngrams(split_words(texts), shingle_size)
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


@dataclass(frozen=True)
class BBitMinHash:
    """MinHash with `bands` * `rows` hash functions, storing the lowest `bits` bits of each value.

    With the defaults, the LSH false negative rate (no band in common) is 6 in 100,000 at a Jaccard
    similarity of 0.8, and less than one in a million at 0.85.
    """

    bands: int = 32
    rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.bands <= 64:
            raise ValueError("There must be from 1 to 64 bands.")

    @property
    def size(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash value per set and hash function, rehashed for uniform low bits."""
        coeffs = mix64(np.arange(1, 2 * self.size + 1) + (self.seed << 32)).astype(
            np.uint32
        )
        multipliers = coeffs[: self.size, None] | 1
        increments = coeffs[self.size :, None]
        minhashes = np.full((len(offsets) - 1, self.size), 2**32 - 1, np.uint32)
        shingle_sets = np.split(shingles.astype(np.uint32), offsets[1:-1])
        for signature, shingle_set in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingle_set), _SHINGLES_PER_BATCH):
                hashes = multipliers * shingle_set[start : start + _SHINGLES_PER_BATCH]
                hashes += increments
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return mix64(minhashes + (np.arange(self.size, dtype=np.uint64) << 32))

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Sets with an identical band share its key."""
        return minhashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack signatures into 64-bit words by bit plane, least significant bit first."""
        padded = np.pad(minhashes, ((0, 0), (0, -self.size % 64)))
        planes = [
            np.packbits((padded >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(planes).view(np.uint64)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of packed signatures, row by row.

        Corrects for chance collisions: distinct values match in b bits with probability 1 / 2^b.
        """
        planes = (left ^ right).reshape(
            len(left), self.bits, left.shape[1] // self.bits
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return 1 - mismatches / self.size / (1 - 0.5**self.bits)

    def lowest_estimate(self, similarity: float) -> float:
        """Return the cutoff below which an estimate safely rules out reaching `similarity`."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - similarity) * no_collision_prob
        stddev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.size)
            / no_collision_prob
        )
        return similarity - _MARGIN_STDDEVS * stddev
