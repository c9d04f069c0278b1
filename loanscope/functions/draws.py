"""Deterministic pseudo-random numbers derived from a loan's id and a seed.

Unlike ``rand()``, they are stable across row orders, partitionings and task retries.
"""

from __future__ import annotations


def sampling_hash(seed: int) -> str:
    """Return an expression for a seeded 64-bit hash of the loan id, collision-free on bigints."""
    return f"xxhash64({seed}L, application_id)"
