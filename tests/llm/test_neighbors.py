"""Tests for multi-probe LSH search against a brute-force baseline on random vectors."""

import math
from itertools import product

import numpy as np
import pytest

from commentlens.llm import neighbors
from commentlens.llm.multiprobe import BucketIndex, HashTables
from tests.llm.corpora import with_clashing_columns


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def clustered(n_vectors, n_dimensions):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((n_vectors // 20, n_dimensions))
    return np.repeat(centroids, 20, axis=0) + 0.1 * rng.standard_normal(
        (n_vectors, n_dimensions)
    )


def test_probe_order_matches_brute_force_perturbation_ranking():
    tables = HashTables(2.0, n_tables=3, n_projections=4, n_probes=50)
    query = np.array([0.3, -1.2, 0.7])
    positions = tables._positions(query)
    key_steps = tables._parameters(3)[2]
    keys = tables.buckets(query)
    scored_buckets = []
    for table, deltas in product(range(3), product((-1, 0, 1), repeat=4)):
        boundary_dists = [
            {-1: frac, 0: 0, 1: 1 - frac}[delta]
            for delta, frac in zip(deltas, positions[table] % 1)
        ]
        scored_buckets.append(
            (
                sum(d**2 for d in boundary_dists),
                (keys + (key_steps * deltas).sum(axis=1))[table],
            )
        )
    probes = tables.probes(query).tolist()
    assert set(probes[:3]) == set(keys) and probes[3:] == [
        key for _, key in sorted(scored_buckets)[3:50]
    ]


def test_clustered_vectors_reach_high_recall_with_few_candidates():
    vectors = clustered(4_000, 32)
    index = BucketIndex(HashTables(2.0), vectors)
    candidates = {
        row: set(index.candidates(vectors[row])) for row in range(0, 4_000, 200)
    }
    assert max(map(len, candidates.values())) < 100
    assert (
        np.mean(
            [
                len(ids & set(range(row, row + 20))) / 20
                for row, ids in candidates.items()
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_recall_and_exact_scores(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbors, "VALUES_PER_BLOCK", 3_000)
    vectors = (
        clustered(3_000, 24)
        if shape == "clustered"
        else np.random.default_rng(0).standard_normal((3_000, 24))
    )
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    results = sorted(
        neighbors.nearest_neighbors(
            df, df.filter("vec_id % 20 = 0"), tuning_queries=50
        ).collect()
    )
    n_hits = 0
    for query_id in range(0, 3_000, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(
            *(row for row in results if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        n_hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert n_hits / len(results) >= 0.9


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (3, [1.0, 1e9]),
        (None, [1.0, 0.0]),
    ]
    df = create_embeddings_df(
        spark,
        [*rows, (4, [1.0]), (5, [4.0]), (6, [1.0, 2.0, 3.0]), *enumerate(invalid, 10)],
    )
    result_df = neighbors.nearest_neighbors(df, df.filter("vec_id NOT IN (1, 2, 3, 5)"))
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1e9),
        (4, 1, 5, 3.0),
    ]
    assert neighbors.nearest_neighbors(df.limit(0), df).isEmpty()
