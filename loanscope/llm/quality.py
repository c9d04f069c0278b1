"""Document quality filters based on heuristic counts and distance from reference language profiles.

All metrics are projections of built-in functions: a single scan, with no shuffle or Python UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from loanscope.functions.sql import array, double, text
from loanscope.llm.frames import pack_row, with_chained_columns, unpack_row
from loanscope.llm.languages import (
    CHARACTER_CLASSES,
    LANGUAGE_REFERENCES,
    LanguageReference,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW_WORDS = 3
_LINE_SPACE = text(r"[\x09-\x0D]")
_NOT_SPACE = text(r"[^\x20\x09-\x0D]")
_NOT_SYMBOLS = text("[^#*$%&|<>]+")

# Common words still match with a small amount of leading or trailing punctuation.
_PUNCTUATION = text('.,;:!?"()')
_PUNCTUATION_BYTES = 2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base counts and the two Jensen-Shannon distances, which range from 0 to 1.

    The distance thresholds are the semi-axes of an ellipse, so a document close to both also fails.
    Histograms with fewer than ``min_histogram_chars`` characters or ``min_histogram_words`` words
    are too small to be reliable and are not compared.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    min_histogram_chars: int = 100
    min_histogram_words: int = 50
    references: Mapping[str, LanguageReference] = field(
        default_factory=LANGUAGE_REFERENCES.copy
    )


def _with_character_counts(rows: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``class_counts`` and ``n_symbols`` by stripping each character class in turn."""
    strip_exprs, remaining_col = {}, "body"
    for name, pattern in CHARACTER_CLASSES.items():
        strip_exprs[f"past_{name}"] = (
            f"regexp_replace({remaining_col}, {text(pattern + '+')}, '')"
        )
        remaining_col = f"past_{name}"
    return with_chained_columns(
        rows,
        **strip_exprs,
        lengths=array(f"length({name})" for name in ["body", *strip_exprs]),
        class_counts=array(
            f"lengths[{i}] - lengths[{i + 1}]" for i in range(len(strip_exprs))
        ),
        n_chars="lengths[0]",
        n_symbols=f"bigint(length(regexp_replace({remaining_col}, {_NOT_SYMBOLS}, '')))",
    )


def _with_word_counts(rows: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words``, ``word_chars`` and ``n_dup_lines``."""
    return with_chained_columns(
        rows,
        lines=rf"filter(split(body, '\n'), line -> line RLIKE {_NOT_SPACE})",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        words=f"array_remove(split(regexp_replace(body, {_LINE_SPACE}, ' '), ' '), '')",
        n_words="bigint(size(words))",
        word_chars=f"bigint(n_chars - class_counts[{list(CHARACTER_CLASSES).index('space')}])",
    )


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, in O(n log n) time for any text length.

    Each n-gram is encoded as a long with its hash in the high bits and its position in the low
    bits. These keys are cheap to sort, and only the few n-grams that share a hash then need to be
    sorted as strings.
    """
    ngram_words = ", ".join(f"words[i + {j}]" for j in range(_REPEAT_WINDOW_WORDS))
    start_words = (
        f"slice(words, 1, greatest(size(words) - {_REPEAT_WINDOW_WORDS - 1}, 0))"
    )
    same_hash = " OR ".join(
        f"shiftright(k ^ get(keys, j {sign} 1), 32) = 0" for sign in "-+"
    )
    candidates = (
        f"transform(filter(keys, (k, j) -> {same_hash}), k -> int(k & {2**32 - 1}))"
    )
    ngrams = f"transform({candidates}, i -> struct(concat_ws(' ', {ngram_words}) AS phrase, i AS at))"
    same_ngram = " OR ".join(
        f"w.phrase = get(windows, j {sign} 1).phrase" for sign in "-+"
    )
    newly_covered = f"transform(repeats, (at, j) -> least({_REPEAT_WINDOW_WORDS}, at - get(repeats, j - 1)))"
    return with_chained_columns(
        rows,
        unsorted=f"transform({start_words}, (w, i) -> shiftleft(xxhash64({ngram_words}), 32) | i)",
        keys="sort_array(unsorted)",
        windows=f"sort_array({ngrams})",
        repeats=f"sort_array(filter(windows, (w, j) -> {same_ngram}).at)",
        n_repeat_words=f"aggregate({newly_covered}, 0L, (total, more) -> total + more)",
    )


def _jensen_shannon_distance(
    counts: Sequence[str], total: str, reference_probs: Sequence[float]
) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance between a histogram and a reference.

    Both get an extra bin for all unlisted values. The expected divergence of a same-sized sample
    from the reference is subtracted first, so that sampling bias does not penalize short texts.
    """
    observed = array([*counts, f"{total} - ({' + '.join(counts)})"])
    expected = array(
        map(double, [*reference_probs, max(0.0, 1 - sum(reference_probs))])
    )
    kl_term = "coalesce({0} * log2(try_divide(2 * {0}, p + q)), 0D)"
    terms = f"""zip_with(transform({observed}, n -> n / {total}), {expected},
        (p, q) -> {kl_term.format("p")} + {kl_term.format("q")})"""
    sampling_bias = f"{double(len(reference_probs) / (8 * math.log(2)))} / {total}"
    return f"sqrt(greatest(0D, aggregate({terms}, 0D, (a, b) -> a + b) / 2 - {sampling_bias}))"


def _with_distances(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``nearest``, the reference language with the smallest threshold-normalized distance."""
    common_words = sorted(
        {word for ref in rules.references.values() for word in ref.words}
    )
    candidates = []
    for language, reference in rules.references.items():
        char_distance = _jensen_shannon_distance(
            [f"class_counts[{i}]" for i in range(len(CHARACTER_CLASSES))],
            "n_chars",
            [reference.characters.get(name, 0.0) for name in CHARACTER_CLASSES],
        )
        word_distance = _jensen_shannon_distance(
            [f"word_counts[{common_words.index(word)}]" for word in reference.words],
            "n_words",
            list(reference.words.values()),
        )
        candidates.append(f"""struct(
            IF(n_chars < {max(1, rules.min_histogram_chars)}, NULL, {char_distance}) AS by_chars,
            IF(n_words < {max(1, rules.min_histogram_words)}, NULL, {word_distance}) AS by_words,
            {text(language)} AS language)""")
    normalized_distance = f"""hypot(coalesce(c.by_chars, 0) / {double(rules.max_char_distance)},
        coalesce(c.by_words, 0) / {double(rules.max_word_distance)})"""
    length_filter = f"octet_length(w) <= {max(len(word.encode()) for word in common_words) + _PUNCTUATION_BYTES}"
    normalized_words = f"transform(filter(words, w -> {length_filter}), w -> lower(btrim(w, {_PUNCTUATION})))"
    return with_chained_columns(
        rows,
        hits=f"filter({normalized_words}, w -> w IN ({', '.join(map(text, common_words))}))",
        word_counts=f"""transform({array(map(text, common_words))},
            word -> size(hits) - size(array_remove(hits, word)))""",
        candidates=array(candidates),
        nearest=f"array_min(transform(candidates, c -> struct({normalized_distance} AS strain, c AS c)))",
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    lang_expr = "string(lang)" if "lang" in docs.columns else "string(NULL)"
    packed_df = with_chained_columns(
        pack_row(docs, label=lang_expr), body="coalesce(row.text, '')"
    )
    counts_df = _with_repeat_words(_with_word_counts(_with_character_counts(packed_df)))
    metrics_df = _with_distances(counts_df, rules)
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    distance_applies = (
        f"label IS NULL OR label IN ({', '.join(map(text, rules.references))})"
    )
    return metrics_df.selectExpr(
        "row",
        *BASE_COUNTS,
        f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed",
        f"({distance_applies}) AND nearest.strain > 1 AS diverges",
        "nvl2(nearest.c.by_words, nearest.c.language, NULL) AS nearest_language",
        "nearest.c.by_chars AS char_distance",
        "nearest.c.by_words AS word_distance",
    ).selectExpr("*", "NOT (base_failed OR diverges) AS kept")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the base counts, the distances from the nearest language, and the ``kept`` flag.

    ``word_chars`` counts the characters in words, and ``n_symbols`` counts ``#*$%&|<>`` characters.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts the words in trigrams that occur more than once. ``base_failed`` flags text that is too
    short or too repetitive, including null or empty text. Other documents are kept if
    ``char_distance`` and ``word_distance`` are within the thresholds for some language. A distance
    is null if the text is too short to compute it. The optional ``lang`` column is used only to
    skip the distance check for languages that have no reference.
    """
    result_columns = [
        "base_failed",
        "kept",
        "nearest_language",
        "char_distance",
        "word_distance",
    ]
    return unpack_row(_apply_quality_rules(docs, rules), *BASE_COUNTS, *result_columns)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns."""
    return unpack_row(_apply_quality_rules(docs, rules).filter("kept"))
