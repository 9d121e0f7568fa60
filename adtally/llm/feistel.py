"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate without a lookup table."""

import numpy as np

from adtally.llm.arrays import mix64

FEISTEL_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation defined by ``key``.

    Uses a Feistel network over the smallest even bit width that covers ``size`` values.
    Out-of-range results are permuted again until they are in range, which takes fewer than four
    passes on average. This is cycle-walking, from Black and Rogaway, "Ciphers with Arbitrary
    Finite Domains" (2002).
    """
    if ((indices < 0) | (indices >= size)).any():
        raise ValueError(f"numbers must lie in 0 .. {size - 1}")
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    low_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = mix64(
        mix64(np.array([key % 2**64], np.uint64))
        + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right ^ subkey) & low_mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
