"""Per-language reference distributions of character classes and common words in ordinary prose."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Each character is assigned to the first matching class, or to ``other`` if none matches.
CHARACTER_CLASSES = {
    "plain": "[a-z]",
    "space": r"[\x20\x09-\x0D]",
    "upper": r"[\p{Lu}\p{Lt}]",
    "accented": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "punctuation": r"""[.,;:!?¡¿…'"()\p{Pd}\p{Pi}\p{Pf}]""",
}


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes and common words.

    In each distribution, unlisted classes or words share the remaining probability mass.
    """

    characters: Mapping[str, float]
    words: Mapping[str, float]


def build_latin_reference(common_words: str, accented_freq: float) -> LanguageReference:
    """Build a Latin-script language reference from common words in descending frequency order.

    Word frequencies follow Zipf's law. Non-lowercase classes vary little across these languages.
    """
    base_freqs = {"space": 0.16, "upper": 0.025, "digit": 0.005, "punctuation": 0.028}
    return LanguageReference(
        characters={
            "plain": 0.78 - accented_freq,
            "accented": accented_freq,
            **base_freqs,
        },
        words={
            word: 0.06 / rank**0.85 for rank, word in enumerate(common_words.split(), 1)
        },
    )


# The 20 most frequent function words and the accented-letter frequency for each language.
LANGUAGE_REFERENCES = {
    "de": build_latin_reference(
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
        0.015,
    ),
    "en": build_latin_reference(
        "the of and to a in is that it for was on with as be by at this are from", 0.001
    ),
    "es": build_latin_reference(
        "de la que el en y a los se del las un por con no una su para es al", 0.02
    ),
    "fr": build_latin_reference(
        "de la le et les des en un du une que est pour qui dans à par sur au pas", 0.03
    ),
}
