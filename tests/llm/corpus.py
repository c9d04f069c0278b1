"""Test documents and helpers. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.languages import LANGUAGE_REFERENCES
from loanscope.runtime import create_small_df

# Column names that the operators use internally, plus some that need quoting or escaping.
CLASHING_NAMES = (
    *"row node document component size weight draw repeats words body line lines position".split(),
    *"digest content label stream lead row_no kept n_words shard slot ids _salt".split(),
    "a.b",
    "odd `name`",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a line mixing random words with a language's common words at their usual frequencies."""
    rng = random.Random(seed)
    word_freqs = LANGUAGE_REFERENCES[language].words
    sampled = rng.choices(
        [*word_freqs, None],
        [*word_freqs.values(), 1 - sum(word_freqs.values())],
        k=num_words,
    )
    words = (
        word or "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for word in sampled
    )
    return " ".join(words).capitalize() + "."


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices(ascii_lowercase, k=6))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE"),
    (6, "Émile naïve İ ΟΔΟΣ 日本語 😀 é \x00 \x1c x\u0085y"),
    (7, generate_text(7, 80)),
    (7, generate_text(7, 80)),
    (7, generate_text(8, 80)),
    (None, generate_text(7, 80)),
    (None, generate_text(9, 80)),
    (None, None),
    (-(2**63), "a b c a b c\n\na b c a b c\n \n \n#*$%&|<>"),
    (2**63 - 1, "\n".join(generate_text(n, 300) for n in range(100, 200))),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns."""
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def add_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the columns from ``add_clashing_columns`` that are unchanged in the first row."""
    row = df.first().asDict()
    return {name for name in CLASHING_NAMES if row.get(name) == name}


def brute_force_components(sets: Mapping[Hashable, set]) -> dict:
    """Map each key to the minimum key in its connected component.

    Compares all pairs of sets and links those with a Jaccard similarity of at least 0.8.
    """
    components = {key: key for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            components[a] != components[b]
            and overlap
            and 5 * overlap >= 4 * (len(set_a) + len(set_b) - overlap)
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return components
