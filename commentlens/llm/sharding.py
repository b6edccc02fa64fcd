"""Shuffle a table uniformly at random into exactly balanced shards (Sanders, 1998; Gustedt, 2003)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from commentlens.llm.corpus import long_array
from commentlens.sources.sizes import task_count
from commentlens.sources.workspace import materialize, distribute_library

# monotonically_increasing_id() stores the per-partition row index in the low bits and the partition id above them.
_ROW_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a random ``shard`` (0-based) and ``slot`` (0-based and contiguous within each shard).

    Shard row counts differ by at most one, and every permutation is equally likely. Each input partition is permuted
    and materialized, a communication matrix determines exactly how many of its rows go to each target, and the rows
    are repartitioned and permuted again. A target is a range of a shard's slots small enough for one task. The result
    is deterministic for a given seed and input partitioning, even when tasks are retried.

    Assignment does not depend on column values, so nulls, empty or long texts, ties and duplicate rows need no special
    handling, and duplicates are spread across all shards. With fewer rows than shards, the last shards are empty.
    Empty input returns no rows. All columns are preserved, except that existing ``shard`` and ``slot`` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    distribute_library(df.sparkSession)
    permuted = materialize(
        df.select(struct("*").alias("row"))
        .sortWithinPartitions(rand(int(np.random.default_rng(seed).integers(1 << 62))))
        .withColumn("place", monotonically_increasing_id())
    )
    row_counts = dict(
        permuted.groupBy(shiftright("place", _ROW_BITS)).count().collect()
    )
    source_sizes = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    targets_per_shard = math.ceil(task_count(permuted) / n_shards)
    target_sizes = np.array(
        [
            _even_split(size, targets_per_shard)
            for size in _even_split(source_sizes.sum(), n_shards)
        ]
    )
    matrix = CommunicationMatrix(source_sizes, target_sizes.ravel(), seed)

    @arrow_udf("int")
    def assign_target(row_ids: pa.Array) -> pa.Array:
        return pa.array(
            matrix.targets_of(*np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS))
        )

    repartitioned = permuted.withColumn(
        "target", assign_target("place")
    ).repartitionById(target_sizes.size, "target")
    rank = row_number().over(
        Window.partitionBy("target").orderBy(xxhash64(lit(seed), "place"), "place")
    )
    slot_offset = get(
        long_array((target_sizes.cumsum(axis=1) - target_sizes).ravel()), col("target")
    )
    with_slots = repartitioned.withColumn("slot", slot_offset + rank - 1)
    row = (
        col("row")
        .withField("shard", expr(f"int(target div {targets_per_shard})"))
        .withField("slot", col("slot"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write shuffled rows to new ``shard=N`` Parquet partitions. Reading the files in name order gives slot order."""
    shuffled = shuffle_into_shards(df, n_shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each source partition to each target under a uniform permutation, given their sizes.

    The full matrix is never materialized. Target slots are split recursively between the two halves of the sources,
    with one hypergeometric draw per split. Each draw is seeded by its source range, so a task can compute its own
    matrix row in a logarithmic number of draws, and all rows are mutually consistent.
    """

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        counts = self.target_sizes
        low = 0
        high = len(self.source_sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_without_replacement(
                rng, counts, self.source_sizes[low:middle].sum()
            )
            counts, low, high = (
                (left_counts, low, middle)
                if source < middle
                else (counts - left_counts, middle, high)
            )
        return counts

    def targets_of(self, sources: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each row's target partition. Each source fills its targets sequentially in rank order."""
        targets = np.zeros(len(ranks), np.int32)
        for source in np.unique(sources):
            source_mask = sources == source
            targets[source_mask] = np.searchsorted(
                self.row(source).cumsum(), ranks[source_mask], side="right"
            )
        return targets


def draw_without_replacement(
    rng: np.random.Generator, population_counts: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, even beyond NumPy's population limit of 10**9.

    Each item is sampled with equal probability, then any shortfall or surplus is added or removed in the same way,
    shrinking to about its square root per iteration. All items are treated equally, so the final sample is uniform.
    """
    sample_counts = np.zeros_like(population_counts)
    while shortfall := int(n_samples - sample_counts.sum()):
        pool = population_counts - sample_counts if shortfall > 0 else sample_counts
        sample_counts += np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


def _even_split(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
