"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from creditloom.llm.arrays import splitmix64

# Elements per block of random number generation, sized to fit in the CPU cache.
_BLOCK_ELEMENTS = 256


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Compute a signature of ``num_samples`` (element, level) hashes for a non-empty set with positive weights.

    The probability that two sets collide on a sample equals their weighted Jaccard similarity. Random
    variates are derived from element hashes, so they are consistent across sets without a lookup table.
    Each row of ``weights`` produces one signature, and the variates are generated once for all rows.
    """
    salts = splitmix64(
        splitmix64(np.array([seed])) + np.arange(num_samples, dtype=np.uint64)
    )[:, None]
    shape = (*weights.shape[:-1], num_samples)
    min_priority = np.full(shape, np.inf)
    signature = np.zeros(shape, np.uint64)
    indices = np.indices(shape, sparse=True)
    for start in range(0, len(elements), _BLOCK_ELEMENTS):
        block = splitmix64(elements[start : start + _BLOCK_ELEMENTS])
        step, scale, offset = _hashes_to_variates(splitmix64(block ^ salts))
        level = np.floor(
            np.log(
                weights[..., None, start : start + _BLOCK_ELEMENTS], dtype=np.float32
            )
            / step
            + offset
        )
        priority = np.log(scale) - step * (level - offset + 1)
        min_idx = priority.argmin(axis=-1)
        is_new_min = priority[*indices, min_idx] < min_priority
        min_priority[is_new_min] = priority[*indices, min_idx][is_new_min]
        signature[is_new_min] = (
            block[min_idx] + level[*indices, min_idx].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return signature


def hash_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split the signature into ``num_bands`` equal-sized LSH bands and return one hash per band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in signature.reshape(-1, num_bands):
        keys = splitmix64(splitmix64(keys) ^ row)
    return keys.view(np.int64)


def _hashes_to_variates(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates (2 x 13 bits each) and one uniform variate (12 bits) from each hash."""

    def extract_uniform(shift: int, num_bits: int) -> np.ndarray:
        bit_field = (hashes >> np.uint64(shift)).astype(np.uint16) & np.uint16(
            (1 << num_bits) - 1
        )
        return (bit_field + np.float32(0.5)) * np.float32(0.5**num_bits)

    return (
        -np.log(extract_uniform(0, 13) * extract_uniform(13, 13)),
        -np.log(extract_uniform(26, 13) * extract_uniform(39, 13)),
        extract_uniform(52, 12),
    )
