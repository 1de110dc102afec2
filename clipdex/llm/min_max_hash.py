"""Batched computation of shingle sets, min-max hash signatures and LSH buckets for texts.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased signature
values per permutation. They are negatively correlated, which lowers the variance (Ji et al.,
"Min-Max Hash for Jaccard Similarity", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clipdex.llm.batches import dictionary_encode_words, splitmix64

# Number of shingles permuted at once, sized so that the permuted values fit in the CPU cache.
_SHINGLES_PER_CHUNK = 1024


class MinMaxHash:
    """Computes signatures of ``bands * band_size`` values from half as many permutations.

    Two texts with similarity s share no bucket with a probability of about
    ``(1 - s ** band_size) ** bands``. With the defaults, this false negative rate is 6e-5 at
    s = 0.8 and 3e-7 at s = 0.85.
    """

    def __init__(
        self, shingle_words: int = 5, bands: int = 32, band_size: int = 6, seed: int = 0
    ):
        if min(shingle_words, bands, band_size) < 1 or bands % 2:
            raise ValueError("sizes must be positive, and the number of bands even")
        self.shingle_words = shingle_words
        self.bands = bands
        shape = (2, bands * band_size // 2, 1)
        factors, self._shifts = np.random.default_rng(seed).integers(
            0, 2**32, shape, np.uint32
        )
        # An odd factor makes ``factor * x + shift`` a permutation of the 32-bit integers.
        self._factors = factors | 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit hashes of each text's word shingles.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        ``shingle_words`` produces one shingle; a null or blank text produces none.
        """
        words, word_indices, offsets = dictionary_encode_words(pc.ascii_lower(texts))
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            word_indices
        ]
        num_shingles = max(len(hashes) - self.shingle_words + 1, 0)
        shingles = _combine_hashes(
            [hashes[i : i + num_shingles] for i in range(self.shingle_words)]
        )
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            elif end > start:
                yield _combine_hashes(hashes[start:end, None])
            else:
                yield shingles[:0]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minimum under each permutation, followed by its maximum under each."""
        minima = np.full(len(self._factors), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = self._factors * shingles[
                start : start + _SHINGLES_PER_CHUNK
            ].astype(np.uint32)
            permuted += self._shifts
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per signature and band.

        The minimum and maximum of a permutation never fall in the same band.
        """
        banded = signatures.astype(np.uint64).reshape(len(signatures), self.bands, -1)
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return _combine_hashes([band_ids, *np.moveaxis(banded, 2, 0)])


def _combine_hashes(columns) -> np.ndarray:
    """Combine the columns into one hash per row, as int64 to match Spark's long type."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = splitmix64(hashes + column)
    return hashes.view(np.int64)
