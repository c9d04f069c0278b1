"""Labelling functions (voters) for toxicity: lexicons and regexes that each cast a binary vote."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.terms import (
    DENSE_MARKER,
    STEM_LENGTHS,
    TermFinder,
    select_predictive_terms,
    find_known_terms,
)

# Common abusive English terms by category. A trailing asterisk marks a stem.
LEXICONS = {
    "name_calling": "idiot idiot* moron moron* imbecil* cretin dimwit loser losers jerk".split(),
    "contempt": "stupid dumb pathetic worthless disgusting despicable vile".split(),
    "dehumanizing": "scum scumbag vermin subhuman lowlife filth trash".split(),
    "profanity": "fuck fuck* shit shitty bitch bitch* asshol* bastard bastards bullshit".split(),
}

# RE2 patterns for toxic language that single-word matching would miss.
PATTERNS = {
    "hostile_order": r"(?i)\b(shut up|get lost|drop dead|go to hell|kill yourself)\b",
    "threat": r"(?i)\b(i|we)('ll| will) (kill|hurt|beat|destroy) you\b",
    "masked_swearing": r"(?i)\b(f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole)",
}

# Mined words are hash-partitioned across this many voters, so the label model can use their
# agreement as evidence.
_WORD_VOTERS = 4

# The label model takes one count per combination of votes, so this bounds its input size.
MAX_VOTERS = 20


@dataclass(frozen=True)
class Voters:
    """A set of labelling functions: named term lexicons and named regex patterns."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if not 0 < len(self.names) <= MAX_VOTERS:
            raise ValueError(f"there must be from 1 to {MAX_VOTERS} voters")

    @property
    def names(self) -> list[str]:
        """The names of all voters, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    def poll(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with one bit set for each voter that matches it."""
        finder, term_masks = self._listed_terms
        vote_masks = np.zeros(len(texts), np.int64)
        text_indices, term_indices = finder.find(texts)
        np.bitwise_or.at(vote_masks, text_indices, term_masks[term_indices])
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            vote_masks[matches.to_numpy(zero_copy_only=False)] |= 1 << bit
        return vote_masks

    def votes(self, text: str | Column) -> Column:
        """Apply ``poll`` to a text column as an Arrow UDF."""
        return F.arrow_udf(lambda texts: pa.array(self.poll(texts)), "long")(text)

    @cached_property
    def _listed_terms(self) -> tuple[TermFinder, np.ndarray]:
        mask_by_term: dict[str, int] = defaultdict(int)
        for bit, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon:
                mask_by_term[term] |= 1 << bit
        return TermFinder(list(mask_by_term)), np.array(
            list(mask_by_term.values()), np.int64
        )


def mine_lexicons(
    labelled_texts: DataFrame, min_precision: float, max_terms: int
) -> dict[str, list[str]]:
    """Mine lexicons from deduplicated labelled texts in any language.

    Each toxic text contributes its most predictive word, stem of each length and dense term. A
    term is kept only if at least two texts contribute it, which excludes harmless words from a
    heavily duplicated toxic text.
    """
    matched_terms = find_known_terms(
        select_predictive_terms(labelled_texts, min_precision, max_terms), "text"
    )
    stem_filters = (f"t LIKE '{'_' * length}*'" for length in STEM_LENGTHS)
    term_filters = [
        f"right(t, 1) NOT IN ('*', '{DENSE_MARKER}')",
        *stem_filters,
        f"endswith(t, '{DENSE_MARKER}')",
    ]
    top_terms = F.array(
        *(
            F.expr(f"get(filter(held, t -> {predicate}), 0)")
            for predicate in term_filters
        )
    )
    frequent_terms = (
        labelled_texts.filter("label >= 0.5")
        .select(matched_terms.alias("held"))
        .select(F.explode(F.array_compact(top_terms)).alias("term"))
        .groupBy("term")
        .count()
        .filter("count > 1")
    )
    lexicons = defaultdict(list)
    for term in sorted(row.term for row in frequent_terms.collect()):
        if term.endswith(DENSE_MARKER):
            lexicons["mined_dense_terms"].append(term)
        elif term.endswith("*"):
            lexicons[f"mined_stems_of_{len(term) - 1}"].append(term)
        else:
            lexicons[f"mined_words_{zlib.crc32(term.encode()) % _WORD_VOTERS}"].append(
                term
            )
    return dict(sorted(lexicons.items()))
