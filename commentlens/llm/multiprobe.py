"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance, using p-stable projections."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantize ``n_projections`` Gaussian projections to slots of ``width`` (Datar et al., 2004).

    A bucket key is a linear hash of its table and slots, so moving to the next slot adds a constant to the key. An
    infinite width puts all vectors into one bucket, which makes the search exhaustive.
    """

    width: float
    n_tables: int = 16
    n_projections: int = 12
    n_probes: int = 1_024
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key in each table for each row of ``vectors``."""
        return self._keys(np.floor(self._positions(vectors)), vectors.shape[-1])

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the ``n_probes`` buckets across all tables that are most likely to contain a neighbour, best first.

        The closer the query is to a slot boundary, the more likely a neighbour lies across it, so each bucket is scored
        by the sum of squared distances to the boundaries crossed to reach it (Lv et al., 2007). Staying in a slot costs
        nothing, so pruning to the best buckets after each projection still gives the exact top ``n_probes``.
        """
        positions = self._positions(query)
        steps = self._parameters(len(query))[2]
        slots = np.floor(positions)
        keys = self._keys(slots, len(query))
        table_ids = np.arange(self.n_tables)
        scores = np.zeros(self.n_tables)
        for projection in range(self.n_projections):
            slot_offset = (positions - slots)[table_ids, projection]
            step = steps[table_ids, projection]
            scores = np.concatenate(
                [scores, scores + slot_offset**2, scores + (1 - slot_offset) ** 2]
            )
            top_indices = np.argpartition(scores, min(self.n_probes, len(scores)) - 1)[
                : self.n_probes
            ]
            keys = np.concatenate([keys, keys - step, keys + step])[top_indices]
            table_ids = table_ids[top_indices % len(table_ids)]
            scores = scores[top_indices]
        return keys[np.argsort(scores, kind="stable")]

    def _parameters(
        self, n_dimensions: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _random_parameters(
            n_dimensions, self.n_tables, self.n_projections, self.seed
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets, _ = self._parameters(vectors.shape[-1])
        return (np.tensordot(vectors, directions, 1) / self.width + offsets).clip(
            -(2.0**62), 2.0**62
        )

    def _keys(self, slots: np.ndarray, n_dimensions: int) -> np.ndarray:
        return (slots.astype(np.int64) * self._parameters(n_dimensions)[2]).sum(
            axis=-1
        ) + np.arange(self.n_tables)


class BucketIndex:
    """An in-memory LSH index that stores the vectors' bucket keys from all tables in one sorted array."""

    def __init__(self, tables: HashTables, vectors: np.ndarray):
        batches = np.array_split(vectors, 1 + len(vectors) // 4_096)
        keys = np.concatenate([tables.buckets(batch).ravel() for batch in batches])
        order = np.argsort(keys)
        self._tables = tables
        self._keys = keys[order]
        self._rows = order // tables.n_tables

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the row indices in the query's probed buckets, deduplicated across tables."""
        probes = self._tables.probes(query)
        starts = np.searchsorted(self._keys, probes)
        sizes = np.searchsorted(self._keys, probes, side="right") - starts
        rows = np.sort(
            self._rows[
                np.repeat(starts + sizes - sizes.cumsum(), sizes)
                + np.arange(sizes.sum())
            ]
        )
        return rows[np.diff(rows, prepend=-1) > 0]


@lru_cache(maxsize=4)
def _random_parameters(
    n_dimensions: int, n_tables: int, n_projections: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the projection directions, slot offsets and hash coefficients (the key increment per slot)."""
    rng = np.random.default_rng([seed, n_dimensions])
    shape = (n_tables, n_projections)
    directions = rng.standard_normal((n_dimensions, *shape))
    return directions, rng.random(shape), rng.integers(1 << 63, size=shape) | 1
