"""Word shingling, MinHash signatures and LSH forest keys for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanscope.llm.batches import iter_slices, sorted_unique, split_words
from loanscope.llm.hashing import mix64, generate_hash_keys

# Number of one-byte labels in a path below a tree's root region, chosen to fit in a signed long.
PATH_LABELS = 7

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LshForest:
    """A MinHash LSH forest for finding near-duplicate documents.

    Two documents match if their ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. Each of the ``trees`` orders documents by its own MinHash values. Documents that
    agree on the first ``min_depth`` values share a region (an LSH bucket), and only those are
    candidates. The defaults miss three in a million pairs at exactly 80% similarity.
    """

    words: int = 5
    percent: int = 80
    trees: int = 32
    min_depth: int = 5
    seed: int = 42

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``words`` words is a single shingle. A text with no words has none.
        """
        for batch_slice in iter_slices(texts):
            encoded_words, offsets = split_words(pc.ascii_lower(texts[batch_slice]))
            vocabulary = encoded_words.dictionary.cast(pa.binary()).to_pylist()
            vocab_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
            )
            word_hashes = vocab_hashes[encoded_words.indices.to_numpy()]
            # ngram_hashes[n] holds the hash of every (n + 1)-gram, indexed by start position.
            ngram_hashes = [word_hashes]
            for n in range(1, self.words):
                ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[n:])
            for start, end in pairwise(offsets.tolist()):
                width = max(1, min(self.words, end - start))
                yield sorted_unique(ngram_hashes[width - 1][start : end - width + 1])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set, with one row per tree."""
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE], self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.reshape(self.trees, -1)

    def places(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the region hash and the label path below it for each signature and tree."""
        values = signatures.astype(np.uint64)
        regions = np.broadcast_to(
            generate_hash_keys(self.seed, self.trees), values.shape[:2]
        )
        for level in range(self.min_depth):
            regions = mix64(regions + values[:, :, level])
        paths = np.zeros_like(regions)
        for level in range(self.min_depth, values.shape[2]):
            paths = (paths << 8) | (mix64(values[:, :, level]) & 0xFF)
        return regions.astype(np.int64), paths.astype(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        num_hashes = self.trees * (self.min_depth + PATH_LABELS)
        return generate_hash_keys(self.seed, num_hashes).astype(np.uint32) | 1
