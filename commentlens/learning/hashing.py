"""Vector sizing for feature hashing, which includes every word without collecting a vocabulary."""

from __future__ import annotations

BUCKETS_PER_WORD = 4
MIN_BUCKETS = 8_000


def choose_num_features(vocab_size: int, max_features: int) -> int:
    """Return a power of two that keeps hash collisions rare, capped at ``max_features`` at the cost of more collisions."""
    return min(
        1 << max(BUCKETS_PER_WORD * vocab_size, MIN_BUCKETS).bit_length(), max_features
    )
