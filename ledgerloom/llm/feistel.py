"""A keyed permutation of ``range(size)`` that needs no lookup table (Black and Rogaway, 2002)."""

import hashlib

import numpy as np

_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index to its position in the permutation defined by ``key``.

    A Feistel network permutes all integers of an even bit width. Results of ``size`` or more are fed back in until
    they are in range (cycle walking), which averages fewer than four passes. Use for shuffling, not encryption.
    """
    values = np.array(indices, np.uint64)
    if len(values) and values.max() >= size:
        raise ValueError(f"indices must lie in range({size})")
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    subkeys = np.frombuffer(hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8")
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _apply_feistel_network(values[pending], half_bits, subkeys)
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _apply_feistel_network(
    values: np.ndarray, half_bits: np.uint64, subkeys: np.ndarray
) -> np.ndarray:
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    left, right = values >> half_bits, values & mask
    for subkey in subkeys:
        left, right = right, left ^ (_splitmix64_mix(right + subkey) & mask)
    return left << half_bits | right


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
