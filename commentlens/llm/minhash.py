"""Compute word shingles and one-permutation MinHash signatures for Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limit the chunk size because words and their hashes use over ten times the memory of the raw text.
_BYTES_PER_CHUNK = 1 << 20


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words becomes a
    single shingle, and a text with no words yields an empty array.
    """
    for chunk in _chunk_texts(texts):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(chunk.fill_null("")))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        shingles = _hash_ngrams(hashes, shingle_words)
        start = 0
        for end in np.cumsum(words.value_lengths().fill_null(0).to_numpy()).tolist():
            if end - start >= shingle_words:
                sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield _hash_ngrams(hashes[start:end], max(end - start, 1))
            start = end


class MinHasher:
    """One-permutation hashing (Li et al., 2012) with optimal densification (Shrivastava, 2017).

    The shingle hash range is divided into equal bins, and a signature holds the minimum hash in each. An empty bin
    copies the first non-empty bin in its own random probe order, which is the same for all sets. The probability that
    two signatures agree in a bin then equals the Jaccard similarity of their sets.
    """

    def __init__(self, n_bands: int, band_size: int):
        n_bins = n_bands * band_size
        self._shape = (n_bands, band_size)
        self._bin_starts = np.array(
            [(bin_idx << 64) // n_bins for bin_idx in range(n_bins)], np.uint64
        )
        self._borrowing_order = _mix(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
        ).reshape(n_bins, n_bins)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a sorted, non-empty shingle set."""
        min_indices = np.searchsorted(shingles, self._bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        min_indices[empty] = min_indices[
            filled[self._borrowing_order[empty][:, filled].argmin(axis=1)]
        ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        return (
            _mix(self.signature(shingles) + self._bin_starts)
            .reshape(self._shape)
            .sum(axis=1)
            .view(np.int64)
        )


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Group consecutive texts into chunks of about ``_BYTES_PER_CHUNK`` bytes, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(lengths) - lengths
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // _BYTES_PER_CHUNK, prepend=-1)
    ).tolist()
    return (texts[start:stop] for start, stop in pairwise([*chunk_starts, len(texts)]))


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute an order-sensitive hash for each n-gram of ``length`` consecutive values."""
    ngram_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes = _mix(ngram_hashes + hashes[offset : offset + len(ngram_hashes)])
    return ngram_hashes


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published constants."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
