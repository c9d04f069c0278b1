"""Statistical tests of whether a string is uniformly random over an encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into groups, such as digits or uppercase, that natural text uses unevenly."""

    name: str
    groups: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        """All symbols, ordered so that each symbol's index is its numeric value."""
        return "".join(self.groups)


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("base16", (digits, "abcdef")),
    Encoding("base16", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base32", (ascii_lowercase, "234567")),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest matching encoding, or None if none matches or it is a plain word or number."""
    symbols = set(token)
    encoding = next(
        (candidate for candidate in ENCODINGS if symbols <= set(candidate.alphabet)),
        None,
    )
    if encoding is None or any(symbols <= set(group) for group in encoding.groups):
        return None
    return encoding


def _normal_sf(z: float) -> float:
    """Return the standard normal survival function, P(Z > ``z``)."""
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared_p_value(observed: Sequence[int], expected: Sequence[float]) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    statistic = sum((o - e) ** 2 / e for o, e in zip(observed, expected, strict=True))
    dof = len(observed) - 1
    variance = 2 / (9 * dof)
    return _normal_sf((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance))


def compute_p_values(token: str, encoding: Encoding) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is uniformly random."""
    alphabet = encoding.alphabet
    length = len(token)
    counts = Counter(token)
    expected_count = length / len(alphabet)
    centered = [alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token]
    lag_products = [a * b for a, b in pairwise(centered)]
    # A run ends when consecutive values cross the alphabet's midpoint, which has probability 1/2.
    num_crossings = sum(product < 0 for product in lag_products)
    runs_z = (2 * num_crossings - len(lag_products)) / math.sqrt(len(lag_products))
    serial_z = (
        sum(lag_products)
        / ((len(alphabet) ** 2 - 1) / 12)
        / math.sqrt(len(lag_products))
    )
    return {
        "symbols": _chi_squared_p_value(
            [counts[s] for s in alphabet], [expected_count] * len(alphabet)
        ),
        "groups": _chi_squared_p_value(
            [sum(counts[symbol] for symbol in group) for group in encoding.groups],
            [expected_count * len(group) for group in encoding.groups],
        ),
        "runs": 2 * _normal_sf(abs(runs_z)),
        "serial_correlation": 2 * _normal_sf(abs(serial_z)),
    }


def combined_p_value(token: str, encoding: Encoding) -> float:
    """Combine the p-values of all tests using Simes' method."""
    sorted_p_values = sorted(compute_p_values(token, encoding).values())
    return min(
        p * len(sorted_p_values) / rank for rank, p in enumerate(sorted_p_values, 1)
    )


def benjamini_hochberg(
    p_values: Sequence[float], weights: Sequence[float], fdr: float
) -> list[bool]:
    """Return whether the weighted Benjamini-Hochberg procedure rejects each hypothesis.

    The false discovery rate is at most ``fdr`` times the mean weight.
    """
    weighted = [p / weight for p, weight in zip(p_values, weights, strict=True)]
    significant = (
        p
        for rank, p in enumerate(sorted(weighted), 1)
        if p <= fdr * rank / len(weighted)
    )
    cutoff = max(significant, default=-1.0)
    return [p <= cutoff for p in weighted]
