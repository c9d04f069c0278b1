"""Tokenizers for Spark tasks, with per-word caching where it cannot change the result."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from loanscope.llm.batches import (
    from_byte_buffer,
    decode_texts,
    is_whitespace,
    lengths_to_offsets,
    to_byte_buffer,
)

# The concatenated token ids of several texts, and each text's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]

# Word cache limits per Python worker: the number of words, and their total size in bytes.
MEMO_WORDS = 1_000_000
_WORD_CACHE_BYTES = 32 << 20

# A word ends before whitespace, or between an ASCII letter and one of these characters.
_TRAILING_PUNCTUATION = b'!"#$%&)*,.:;?'

# Normalizer and pre-tokenizer steps that never cross a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    *_SPLITTING_STEPS,
)


def _supports_per_word_encoding(spec: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    steps = [
        step
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if spec.get(stage)
        for step in spec[stage].get(steps_key, [spec[stage]])
    ]

    def matches_any(step: dict, templates: Sequence[dict]) -> bool:
        return any(step | template == step for template in templates)

    def may_span_words(token: dict) -> bool:
        return any(
            byte <= 0x20 or byte in _TRAILING_PUNCTUATION
            for byte in token["content"].encode()
        )

    return (
        all(matches_any(step, _WORD_LOCAL_STEPS) for step in steps)
        and any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or may_span_words(token)
            for token in spec["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text starts and word boundaries, plus the end of ``data``."""
    is_space = is_whitespace(data)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    may_end_space = data <= 0x20
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~may_end_space[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letters = (
        np.flatnonzero(is_letter[:-1] & (data[1:] < ord("A")) & ~is_space[1:]) + 1
    )
    is_start[after_letters] = np.isin(data[after_letters], list(_TRAILING_PUNCTUATION))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _gather(encoded: Encoded, indices: np.ndarray) -> Encoded:
    """Return the token ids and offsets of the texts at ``indices``, in that order."""
    ids, offsets = encoded
    lengths = np.diff(offsets)[indices]
    output_offsets = lengths_to_offsets(lengths)
    source_indices = np.repeat(offsets[indices] - output_offsets[:-1], lengths)
    source_indices += np.arange(len(source_indices))
    return ids[source_indices], output_offsets


class _WordCache:
    """Encodes texts using cached token ids per word. A word includes its leading whitespace."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._library = tokenizer
        self._known = (
            pa.array([], pa.string()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = to_byte_buffer(texts)
        starts = _word_starts(data, text_offsets)
        word_dict_array = from_byte_buffer(
            data, starts, pa.string()
        ).dictionary_encode()
        encoded_words = self._look_up(word_dict_array.dictionary)
        ids, offsets = _gather(encoded_words, word_dict_array.indices.to_numpy())
        return ids, offsets[np.searchsorted(starts, text_offsets)]

    def _look_up(self, distinct_words: pa.Array) -> Encoded:
        """Return the token ids of ``distinct_words``, encoding and caching any cache misses.

        The hash table is built on the few requested words and probed with the many cached ones,
        so that it fits in the CPU cache.
        """
        cached_words, ids, offsets = self._known
        match_indices = (
            pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids, new_offsets = self._encode_words(new_words)
        offsets = np.concatenate([offsets, len(ids) + new_offsets[1:]])
        ids = np.concatenate([ids, new_ids])
        self._remember(pa.concat_arrays([cached_words, new_words]), ids, offsets)
        return _gather((ids, offsets), cache_indices)

    def _encode_words(self, words: pa.Array) -> Encoded:
        ids, lengths = [], []
        for batch in batched(decode_texts(words), 256):
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return np.array(ids, np.uint32), lengths_to_offsets(np.array(lengths, int))

    def _remember(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Update the cache. When full, evict the newest words, as frequent ones tend to be early."""
        while len(words) > MEMO_WORDS or words.nbytes > _WORD_CACHE_BYTES:
            words = words[: len(words) // 2]
        self._known = words, ids[: offsets[len(words)]], offsets[: len(words) + 1]


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer: a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.

    Broadcast it so that executors need no copy of the file and each Python worker loads it once.
    """

    library: str
    content: bytes

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{filename} is neither a .json nor a .model file")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a hash of the file content and the name and version of the tokenizer library."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts to token ids, without added special tokens, truncation or padding."""
        if self._memo:
            return self._memo.encode(texts)
        if self.library == "sentencepiece":
            ids_per_text = self._loaded.encode(decode_texts(texts), num_threads=1)
        else:
            ids_per_text = [
                self._loaded.encode(x, add_special_tokens=False).ids
                for x in decode_texts(texts)
            ]
        lengths = np.fromiter(map(len, ids_per_text), int)
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_offsets(lengths)

    @cached_property
    def _loaded(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> _WordCache | None:
        if self.library == "tokenizers" and _supports_per_word_encoding(
            json.loads(self.content)
        ):
            return _WordCache(self._loaded)
        return None
