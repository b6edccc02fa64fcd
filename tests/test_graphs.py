"""Tests for domain groups, keyword centrality and the underlying graph algorithms."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from commentlens.operators import graphs
from commentlens.plans import screening, topics
from commentlens.plans.common_sql import LATEST_LABELS
from commentlens.plans.screening_sql import SCREEN_VERDICTS
from tests import brute_force
from tests.helpers import assert_rows_equal, run_duckdb_query, read_table_rows


def assert_ranks(ranks_df, weights):
    actual = {node: metrics for node, *metrics in ranks_df.collect()}
    expected = brute_force.pagerank(weights)
    assert actual.keys() == expected.keys()
    for node, expected_metrics in expected.items():
        assert actual[node] == pytest.approx(expected_metrics, rel=1e-7)


def test_connected_components_on_chain_star_and_random_graphs(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(graphs, "BYTES_PER_FOREST", 100)
    rng = random.Random(0)
    chain = [f"chain{i}" for i in rng.sample(range(1_000), 1_000)]
    edges = [
        *pairwise(chain),
        *((f"leaf{i}", "zhub") for i in range(500)),
        ("loop", "loop"),
    ]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(220)]
    expected = {
        node: min(group)
        for node, group in brute_force.connected_components(edges).items()
        if node != min(group)
    }
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_pagerank_on_slow_mixing_graphs_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 20)
    weights = {("hub", f"leaf{i}"): 1 + i % 3 for i in range(150)}
    weights |= {(f"path{i}", f"path{i + 1}"): 1 for i in range(40)}
    weights |= {("left", "right"): 100_000}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], ["a", "b", "weight"]
    )
    assert_ranks(graphs.weighted_pagerank(edges_df), weights)


def test_keyword_centrality(spark, data_dir):
    weights = Counter()
    for row in run_duckdb_query(data_dir, f"SELECT keywords FROM {LATEST_LABELS}"):
        keywords = {
            keyword.lower() for keyword in row["keywords"] or [] if keyword is not None
        }
        weights.update(combinations(sorted(keywords), 2))
    assert_ranks(topics.keyword_centrality(spark, data_dir), weights)


def test_domain_spam_shares_and_linked_groups(spark, data_dir):
    comments = read_table_rows(data_dir, "raw_comments")
    is_spam = {
        row["comment_id"]: row["is_spam"]
        for row in run_duckdb_query(data_dir, SCREEN_VERDICTS)
    }
    comment_ids_by_host = defaultdict(set)
    video_ids_by_host = defaultdict(set)
    for row in comments:
        for host in brute_force.extract_hosts(row["text"]):
            comment_ids_by_host[host].add(row["comment_id"])
            video_ids_by_host[host].add(row["video_id"])

    expected_shares = [
        {
            "domain_name": host,
            "n_comments": len(comment_ids),
            "n_videos": len(video_ids_by_host[host] - {None}),
            "n_judged": len(spam_flags),
            "n_spam": sum(spam_flags),
            "spam_share": sum(spam_flags) / len(spam_flags) if spam_flags else None,
        }
        for host, comment_ids in comment_ids_by_host.items()
        for spam_flags in [
            [is_spam[comment_id] for comment_id in comment_ids if comment_id in is_spam]
        ]
    ]
    assert_rows_equal(screening.domain_spam_shares(spark, data_dir), expected_shares)

    expected_groups = [
        {
            "domain_name": host,
            "group_name": min(group),
            "group_size": len(group),
            "group_comments": len(
                set().union(*(comment_ids_by_host[member] for member in group))
            ),
        }
        for host, group in brute_force.connected_components(
            brute_force.extract_hosts(row["text"]) for row in comments
        ).items()
    ]
    assert_rows_equal(screening.linked_domain_groups(spark, data_dir), expected_groups)
