"""An inverted file index with product-quantised residuals (IVF-PQ), following Jégou, Douze and Schmid (2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Dimensions and codewords per subspace; each subspace is encoded in one byte.
_SUBSPACE_WIDTH, _CODEWORDS = 4, 256

# Sample sizes for codebook training and probe radius calibration, and the number of k-means iterations.
_CODEBOOK_ROWS = 4_096
_TRIAL_ROWS = 4_096
_KMEANS_STEPS = 8

# Number of distances held in memory at once during nearest-centroid search.
_BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ index: inverted list centroids (``centres``), one codebook per subspace and a probe radius (``reach``).

    A vector probes every list whose boundary with its assigned list is within the radius, so it probes more
    lists in dense regions. Vectors of a different dimension are truncated or zero-padded, which never
    increases the distance between them.
    """

    centres: np.ndarray
    codebooks: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, cosine: float, recall: float, seed: int
    ) -> ProductQuantiser:
        """Fit the index to unit vectors, calibrating the probe radius for ``recall`` on pairs at similarity ``cosine``."""
        rng = np.random.default_rng(seed)
        points = _resize_vectors(
            sample, -(-sample.shape[1] // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        )
        # Training vectors lie further from list boundaries than unseen ones, so hold some out for calibration.
        num_held_out = len(sample) // 4
        centroids = _fit_kmeans(points[num_held_out:], num_lists, rng)
        codebook_sample = points[:_CODEBOOK_ROWS]
        residuals = (
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)]
        )
        codebooks = np.stack(
            [
                _fit_kmeans(subspace, _CODEWORDS, rng)
                for subspace in _split_subspaces(residuals)
            ]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_probe_radius(
                sample[: num_held_out + 1], centroids, cosine, recall, rng
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's assigned list, residual PQ codes and quantisation error."""
        points = _resize_vectors(vectors, self.centres.shape[1])
        assignments = _find_nearest_centroids(points, self.centres)
        subspaces = _split_subspaces(points - self.centres[assignments])
        codes = np.stack(
            [
                _find_nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            assignments,
            codes.T.astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def probes(
        self, vectors: np.ndarray, assignments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the lists each vector probes, including its own, and the count per vector."""
        points = _resize_vectors(vectors, self.centres.shape[1]).astype(float)
        list_ids = []
        counts = []
        centroids = self.centres.astype(float)
        for block in _block_slices(len(points), centroids):
            partial_distances = _partial_squared_distances(points[block], centroids)
            assigned_centroids = centroids[assignments[block]]
            distance_gaps = partial_distances - np.take_along_axis(
                partial_distances, assignments[block, None], axis=1
            )
            centroid_distances = np.sqrt(
                np.maximum(
                    _partial_squared_distances(assigned_centroids, centroids)
                    + (assigned_centroids**2).sum(axis=1, keepdims=True),
                    0,
                )
            )
            probe_mask = distance_gaps <= 2 * centroid_distances * self.reach + 1e-6
            list_ids.append(np.nonzero(probe_mask)[1].astype(np.int32))
            counts.append(probe_mask.sum(axis=1))
        return np.concatenate(list_ids), np.concatenate(counts)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's encoded vectors (rows) to queries (columns) using lookup tables."""
        subspaces = _split_subspaces(
            _resize_vectors(queries, self.centres.shape[1]) - self.centres[list_id]
        )
        squared_distances = np.tile((subspaces**2).sum(axis=(0, 2)), (len(codes), 1))
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T
        ):
            lookup_table = -2 * codebook @ subspace.T
            lookup_table += (codebook**2).sum(axis=1, keepdims=True)
            squared_distances += lookup_table[subspace_codes]
        return np.sqrt(np.maximum(squared_distances, 0))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting each point's squared norm."""
    partial_distances = points @ (-2 * centroids.T)
    partial_distances += (centroids**2).sum(axis=1)
    return partial_distances


def _block_slices(num_rows: int, centroids: np.ndarray) -> list[slice]:
    block_size = max(1, _BLOCK_CELLS // len(centroids))
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = (
        _partial_squared_distances(points[block], centroids).argmin(axis=1)
        for block in _block_slices(len(points), centroids)
    )
    return np.concatenate(list(nearest)).astype(np.int32)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_STEPS):
        assignments = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, axis, len(centroids)) for axis in points.T],
            axis=1,
        )
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids


def _estimate_probe_radius(
    sample: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the probe radius needed to achieve ``recall``.

    Sample vectors are rotated in random directions to form pairs with similarity ``cosine``. The radius is the
    ``recall`` quantile of the distance from each pair's list boundary to the nearer of its two vectors.
    The boundary lies between the two, so half their distance is always sufficient.
    """
    if recall >= 1:
        return float(np.sqrt(2 - 2 * cosine) / 2)
    vectors = sample[rng.integers(len(sample), size=_TRIAL_ROWS)]
    noise = rng.standard_normal(vectors.shape)
    noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
    noise *= np.sqrt(1 - cosine**2) / np.maximum(
        np.linalg.norm(noise, axis=1, keepdims=True), 1e-12
    )
    pair = [
        _resize_vectors(side, centroids.shape[1])
        for side in (vectors, cosine * vectors + noise)
    ]

    centroids_a, centroids_b = (
        centroids[_find_nearest_centroids(side, centroids)] for side in pair
    )
    normals = (centroids_a - centroids_b) / np.maximum(
        np.linalg.norm(centroids_a - centroids_b, axis=1, keepdims=True), 1e-12
    )
    margins = [
        np.abs(((side - (centroids_a + centroids_b) / 2) * normals).sum(axis=1))
        for side in pair
    ]
    return float(np.quantile(np.minimum(*margins), recall, method="higher"))
