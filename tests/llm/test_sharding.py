"""Tests for the uniform shuffle: exact shard sizes, sampling distributions and output files."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from commentlens.llm.sharding import (
    CommunicationMatrix,
    draw_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved


def test_matrix_distribution_matches_uniform_permutation():
    sources = np.array([2, 0, 3, 1])
    targets = np.array([3, 2, 1])
    n_draws = 3_000
    matrices = (CommunicationMatrix(sources, targets, seed) for seed in range(n_draws))
    observed_counts = Counter(
        tuple(tuple(matrix.row(source)) for source in range(4)) for matrix in matrices
    )
    expected_total = 0
    for matrix, count in observed_counts.items():
        assert np.array_equal(np.sum(matrix, axis=1), sources) and np.array_equal(
            np.sum(matrix, axis=0), targets
        )
        n_permutations = math.prod(
            map(math.factorial, [*sources, *targets])
        ) / math.prod(map(math.factorial, np.ravel(matrix)))
        expected = n_draws * n_permutations / math.factorial(6)
        assert abs(count - expected) < 4 * math.sqrt(expected)
        expected_total += expected
    assert expected_total == pytest.approx(n_draws)


def test_large_population_draws_have_hypergeometric_variance():
    rng = np.random.default_rng(0)
    population = np.array([10**12, 3 * 10**12])
    draws = np.array(
        [draw_without_replacement(rng, population, 2 * 10**12) for _ in range(2_000)]
    )
    assert set(draws.sum(axis=1)) == {2 * 10**12}
    assert draws[:, 0].var() == pytest.approx(2e12 * 0.25 * 0.75 * 0.5, rel=0.15)


def test_shards_are_balanced_shuffled_and_reproducible(spark):
    df = spark.range(0, 9_002, numPartitions=5)
    shuffled_df = shuffle_into_shards(df, 3, seed=1)
    assignments = sorted((row.shard, row.slot, row.id) for row in shuffled_df.collect())
    sizes = [3_001, 3_001, 3_000]
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(sizes[shard])
    ]

    order = np.array([row[2] for row in assignments])
    assert sorted(order) == list(range(9_002))
    assert (
        abs(np.corrcoef(order, np.arange(9_002))[0, 1])
        < 0.04
        > abs(np.corrcoef(order[1:], order[:-1])[0, 1])
    )
    assert get_executed_plan(shuffled_df).count("Exchange") == 1
    assert set(shuffle_into_shards(df, 3, seed=1).collect()) == set(
        shuffled_df.collect()
    )
    assert (
        len(
            set(shuffle_into_shards(df, 3, seed=2).collect())
            & set(shuffled_df.collect())
        )
        < 10
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(odd_docs):
    shuffled_df = shuffle_into_shards(odd_docs, 24)
    assert Counter(shuffled_df.select("doc_id", "text").collect()) == Counter(
        EDGE_CASE_ROWS
    )
    assert sorted(shuffled_df.select("shard", "slot").collect()) == [
        (shard, 0) for shard in range(len(EDGE_CASE_ROWS))
    ]
    assert_columns_preserved(shuffled_df, replaced=["slot"])


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(1_000), f"{tmp_path}/shards", 2)
    for shard in (0, 1):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert len(paths) > 1
        assert [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(500))
