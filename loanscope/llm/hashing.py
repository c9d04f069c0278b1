"""Vectorised integer hashing that is deterministic across machines and NumPy versions."""

from __future__ import annotations

import numpy as np

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


def generate_hash_keys(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` pseudo-random unsigned 64-bit integers from ``seed``."""
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN_GAMMA)
    return mix64(increments + np.uint64(seed % 2**64))
