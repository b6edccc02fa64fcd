"""Connected components and PageRank for undirected graphs, implemented with joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from commentlens.operators.partitioning import lookup_join
from commentlens.sources.sizes import input_bytes
from commentlens.sources.workspace import materialize, distribute_library

MAX_NODES_PER_FOREST = 500_000
BYTES_PER_FOREST = 4 << 20
EDGES_PER_SHARD = 100_000
STEPS_PER_SAVE = 10
MAX_STEPS = 400

Node = str | int


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the string or numeric edges ``(a, b)`` to its ``component``, the smallest reachable node.

    The smallest node of a component has no output row. Large-star and small-star steps (Kiveris et al., 2014) shorten
    long paths geometrically, and between rounds each task merges the edges in its partition. A node's full adjacency
    list is never collected in one place.
    """
    distribute_library(edges.sparkSession)
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lesser"
    )
    while True:
        links = materialize(links)
        # Larger partitions merge more links locally, so coalesce to about one union-find forest per partition.
        coalesced = links.coalesce(1 + input_bytes(links) // BYTES_PER_FOREST)
        links = materialize(coalesced.mapInArrow(_merge_locally, links.schema))
        if _has_converged(links):
            return links.toDF("node", "component")
        links = _small_star(materialize(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy("node").agg(F.min("lesser")).toDF("lesser", "least")
    joined = lookup_join(links, min_neighbours, "lesser", "node")
    return joined.selectExpr("node", "coalesce(least, lesser) AS lesser").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("lesser").alias("least"))
    joined = lookup_join(links, min_neighbours, "node", "lesser")
    return joined.selectExpr(
        "if(lesser = least, node, lesser) AS node", "least AS lesser"
    )


def _has_converged(links: DataFrame) -> bool:
    """Check whether the links form stars: no node has multiple outgoing links, or both outgoing and incoming links."""
    endpoints = links.selectExpr("stack(2, node, 1, lesser, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links with stars of the same connectivity, using a union-find forest of bounded size."""
    parent: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    def build_star_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {"node": list(parent), "lesser": list(map(find_root, parent))}
        )

    for batch in batches:
        for endpoints in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        ):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parent[max_root] = min_root
        if len(parent) > MAX_NODES_PER_FOREST:
            yield build_star_batch()
            parent.clear()
    if parent:
        yield build_star_batch()


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``degree``, ``strength`` and ``rank`` for each ``node`` of the distinct edges ``(a, b, weight)``.

    An undirected graph's transition matrix has real eigenvalues, so iterating with momentum (Golub and Varga, 1961)
    converges, in about a third as many steps as power iteration. It stops when no rank's relative change exceeds
    ``tolerance``. The edges of high-degree nodes are sharded across tasks to avoid skew.
    """
    directed_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight")
    )
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(expr("count(*) AS degree"), expr("sum(weight) AS strength"))
        .selectExpr(
            "*",
            f"int(ceil(degree / {EDGES_PER_SHARD})) AS n_shards",
            "monotonically_increasing_id() AS id",
        )
    )
    n_nodes, total_strength, is_sharded = nodes.selectExpr(
        "count(*)", "sum(strength)", "max(n_shards) > 1"
    ).first()
    if not n_nodes:
        return nodes.selectExpr("node", "degree", "strength", "0D AS rank")

    restart_prob = (1 - damping) / n_nodes
    transitions = materialize(_build_transitions(directed_edges, nodes, damping))
    initial_rank = f"{restart_prob!r}D + {damping!r}D * strength / {total_strength}"
    ranks = nodes.selectExpr(
        "id", "n_shards", f"{initial_rank} AS rank", f"{initial_rank} AS previous"
    )
    for _ in range(MAX_STEPS // STEPS_PER_SAVE):
        ranks = materialize(
            _iterate_ranks(ranks, transitions, restart_prob, damping, is_sharded)
        )
        if ranks.filter(f"abs(rank - previous) > {tolerance!r}D * rank").isEmpty():
            return nodes.join(ranks, "id").select("node", "degree", "strength", "rank")
    raise RuntimeError(
        f"PageRank did not reach the tolerance {tolerance} within {MAX_STEPS} steps."
    )


def _build_transitions(
    directed_edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability of each directed edge, keyed by numeric node IDs.

    Each node also gets a self-loop, marked by ``own_shards``, that carries its state into the next iteration. Each
    iteration therefore reads the ranks once, and the query plan grows linearly with the number of iterations.
    """
    with_target_ids = lookup_join(
        directed_edges,
        nodes.selectExpr("node AS target", "id AS target_id"),
        "target",
        "node",
    )
    transitions = lookup_join(with_target_ids, nodes, "node", "target_id").selectExpr(
        "id",
        "pmod(hash(target_id), n_shards) AS shard",
        "target_id",
        f"{damping!r}D * weight / strength AS share",
        "int(NULL) AS own_shards",
    )
    return transitions.union(nodes.selectExpr("id", "0", "id", "0D", "n_shards"))


def _iterate_ranks(
    ranks: DataFrame,
    transitions: DataFrame,
    restart_prob: float,
    damping: float,
    is_sharded: bool,
) -> DataFrame:
    """Run ``STEPS_PER_SAVE`` PageRank iterations, reusing a single shuffle of ``transitions``."""
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    self_loop_filter = "FILTER (WHERE own_shards IS NOT NULL)"
    rank_sql = f"{momentum!r}D * ({restart_prob!r}D + sum(share * rank)) - {momentum - 1!r}D * max(previous) {self_loop_filter}"
    group_key, *agg_exprs = map(
        expr,
        [
            "target_id AS id",
            "max(own_shards) AS n_shards",
            f"{rank_sql} AS rank",
            f"max(rank) {self_loop_filter} AS previous",
        ],
    )
    join_key = ["id", "shard"] if is_sharded else "id"
    for _ in range(STEPS_PER_SAVE):
        if is_sharded:
            ranks = ranks.selectExpr("*", "explode(sequence(0, n_shards - 1)) AS shard")
        ranks = (
            transitions.join(ranks.hint("shuffle_hash"), join_key)
            .groupBy(group_key)
            .agg(*agg_exprs)
        )
    return ranks
