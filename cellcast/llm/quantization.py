"""Inverted file index with product-quantized residuals (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

import math
from typing import NamedTuple, Self

import numpy as np

SUBSPACE_WIDTH = 8
CODEBOOK_SIZE = 256

_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTROID = 64
_DISTANCES_PER_BATCH = 1 << 20
_PROBE_TRIALS = 4096
_HOLDOUT_MODULUS = 8

# Allows for rounding error in the float32 distance tables.
_ROUNDING_TOLERANCE = 1e-4


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in float64, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class QuantizedIndex(NamedTuple):
    """An IVF-PQ index: coarse centroids, a residual codebook per subspace, and the probe count.

    Inputs must be unit vectors. Vectors whose dimension differs from the training data are
    truncated or zero-padded, which never increases the distance between two vectors.
    """

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, cosine: float, recall: float, seed: int
    ) -> Self:
        """Train on unit vectors, with enough probes to reach `recall` for pairs at exactly `cosine`."""
        rng = np.random.default_rng(seed)
        dim = SUBSPACE_WIDTH * math.ceil(sample.shape[1] / SUBSPACE_WIDTH)
        # Centroids are closer to their training vectors, so tune the probe count on a holdout set.
        holdout_size = len(sample) // _HOLDOUT_MODULUS
        points = _pad_or_truncate(sample[holdout_size:], dim)
        centroids = _fit_kmeans(points, num_lists, rng)
        residuals = points - centroids[_find_nearest_centroids(points, centroids)]
        codebooks = np.array(
            [
                _fit_kmeans(subvectors, CODEBOOK_SIZE, rng)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        trial_vectors = sample[
            rng.integers(holdout_size or len(sample), size=_PROBE_TRIALS)
        ]
        batches = _split_batches(trial_vectors, len(centroids))
        required_probes = np.concatenate(
            [
                _estimate_required_probes(batch, centroids, cosine, rng)
                for batch in batches
            ]
        )
        return cls(
            centroids,
            codebooks,
            int(np.quantile(required_probes, recall, method="higher")),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probe lists (assigned list first), PQ code and quantization error."""
        points = _pad_or_truncate(vectors, self.centres.shape[1])
        batches = _split_batches(points, len(self.centres))
        rankings = (
            _relative_distances(batch, self.centres).argsort(axis=1)
            for batch in batches
        )
        probe_lists = np.vstack(
            [ranking[:, : self.probes].astype(np.int32) for ranking in rankings]
        )
        residuals = points - self.centres[probe_lists[:, 0]]
        subspaces = zip(_split_subspaces(residuals), self.codebooks, strict=True)
        codes = np.column_stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in subspaces
            ]
        )
        errors = np.linalg.norm(points - self.decode(probe_lists[:, 0], codes), axis=1)
        return probe_lists, codes.astype(np.uint8), errors

    def decode(self, list_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct each vector from its coarse centroid and one codeword per subspace."""
        codewords = self.codebooks[np.arange(len(self.codebooks)), codes]
        return self.centres[list_ids] + codewords.reshape(len(codes), -1)

    def shortlist(
        self,
        list_ids: np.ndarray,
        codes: np.ndarray,
        errors: np.ndarray,
        queries: np.ndarray,
        cosine: float,
    ) -> np.ndarray:
        """Return a mask of encoded vectors (rows) and exact `queries` (columns) that may reach `cosine`.

        Distances are sums of lookup table entries, one for the centroid and one per subspace. The
        search radius is widened by each vector's quantization error, so there are no false negatives.
        """
        points = _pad_or_truncate(queries, self.centres.shape[1])
        unique_list_ids, inverse = np.unique(list_ids, return_inverse=True)
        squared_distances = (
            (points**2).sum(axis=1) - 2 * self.centres[unique_list_ids] @ points.T
        )[inverse]
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(points), self.codebooks, codes.T, strict=True
        ):
            squared_distances += (-2 * codebook @ subvectors.T)[subspace_codes]
        squared_distances += (self.decode(list_ids, codes) ** 2).sum(
            axis=1, keepdims=True
        )
        squared_radii = (math.sqrt(2 - 2 * cosine) + errors) ** 2 + _ROUNDING_TOLERANCE
        return squared_distances <= squared_radii[:, None]


def _estimate_required_probes(
    vectors: np.ndarray, centroids: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the rank of each vector's assigned list for a random query at similarity `cosine`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
    distances = _relative_distances(
        _pad_or_truncate(rotated, centroids.shape[1]), centroids
    )
    list_ids = _find_nearest_centroids(
        _pad_or_truncate(vectors, centroids.shape[1]), centroids
    )
    return (distances <= distances[np.arange(len(vectors)), list_ids, None]).sum(axis=1)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    padding = max(0, dim - vectors.shape[1])
    return np.pad(vectors[:, :dim].astype(np.float32), ((0, 0), (0, padding)))


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(points, points.shape[1] // SUBSPACE_WIDTH)


def _split_batches(points: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    return np.array_split(
        points, math.ceil(len(points) * num_centroids / _DISTANCES_PER_BATCH)
    )


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = _split_batches(points, len(centroids))
    return np.concatenate(
        [_relative_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = points[rng.permutation(len(points))[: num_clusters * _POINTS_PER_CENTROID]]
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
