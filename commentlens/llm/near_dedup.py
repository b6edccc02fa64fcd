"""Cluster near-duplicate documents with MinHash LSH, avoiding all-pairs comparisons within a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from commentlens.llm.corpus import (
    filter_by_ids,
    prepare_workers,
    select_texts,
    with_group_aggregates,
    exclude_ids,
)
from commentlens.llm.minhash import MinHasher, shingle_sets
from commentlens.operators.graphs import connected_components
from commentlens.operators.partitioning import (
    ROWS_PER_SALT,
    lookup_join,
    repartition_if_needed,
)
from commentlens.sources.workspace import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    n_bands: int = 40,
    band_size: int = 5,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least ``min_percent``
    percent. ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is ``kept``.

    1. Deduplicate documents with identical shingle sets, regardless of the number of copies.
    2. Assign each set to one LSH bucket per band of its MinHash signature. With the defaults, a pair with 80%
       similarity shares no bucket about once in ten million; use a smaller ``band_size`` for a lower threshold.
    3. Treat each bucket as a star graph, comparing its members only with its hub by exact Jaccard similarity.
    4. For buckets that still span multiple components, use prefix filtering to find the remaining candidate pairs
       and verify those too. The overlap bounds are exact, so the star comparisons lose no connectivity.

    Null, empty and blank texts have no shingles and form singleton groups. A text shorter than ``shingle_words``
    words yields a single shingle, and long texts are not truncated. Duplicate ``doc_id`` values resolve to the text
    with the most shingles. Rows with a null ``doc_id`` are dropped. Empty input returns no rows. Other columns are
    ignored.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The threshold must be from 1 to 100 per cent, and a shingle must have a word."
        )
    prepare_workers(docs.sparkSession)
    texts = repartition_if_needed(select_texts(docs).filter("doc_id IS NOT NULL"))
    sketches = materialize(
        _hash_documents(texts, shingle_words, MinHasher(n_bands, band_size).buckets)
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("node"), first("hashes").alias("buckets"))
    )
    bucket_members = _assign_bucket_hubs(
        distinct_sets.select("node", explode("buckets").alias("bucket"))
    )
    member_hashes = _hash_documents(
        filter_by_ids(texts, bucket_members.select("node")),
        shingle_words,
        lambda s: s.view(np.int64),
    )
    shingles = materialize(
        member_hashes.selectExpr("doc_id AS node", "hashes AS shingles")
    )

    non_hub_members = bucket_members.filter("node <> hub")
    hub_pairs = materialize(
        non_hub_members.selectExpr("node AS a", "hub AS b").distinct()
    )
    components = connected_components(_confirmed(hub_pairs, shingles, min_percent))
    unresolved_nodes = materialize(
        _find_unresolved_nodes(non_hub_members, components).join(shingles, "node")
    )
    candidate_pairs = materialize(
        _find_candidate_pairs(_select_prefix_shingles(unresolved_nodes, min_percent))
    )
    if not candidate_pairs.isEmpty():
        extra_edges = _confirmed(
            candidate_pairs, unresolved_nodes.select("node", "shingles"), min_percent
        )
        components = connected_components(components.toDF("a", "b").union(extra_edges))

    set_components = _with_component(distinct_sets, components).select(
        "set_hash", "component"
    )
    return (
        lookup_join(sketches.drop("hashes"), set_components, "set_hash", "doc_id")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the duplicates found by ``find_near_duplicate_groups``, preserving all columns and rows with a null id."""
    return exclude_ids(
        docs,
        find_near_duplicate_groups(docs, **options).filter("NOT kept").select("doc_id"),
    )


def _hash_documents(
    texts: DataFrame, shingle_words: int, derive: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the size, 128-bit hash and derived ``hashes`` of the shingle set for each ``doc_id``."""
    hashed = texts.mapInArrow(
        partial(_describe_sets, shingle_words, derive),
        "doc_id bigint, n_shingles bigint, set_hash string, hashes array<bigint>",
    )
    largest_set = F.max(struct("n_shingles", "set_hash", "hashes")).alias("largest")
    return hashed.groupBy("doc_id").agg(largest_set).select("doc_id", "largest.*")


def _describe_sets(
    shingle_words: int,
    derive: Callable[[np.ndarray], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sets = shingle_sets(batch["text"], shingle_words)
        sizes, digests, hashes = zip(
            *((len(s), xxhash.xxh3_128_hexdigest(s), derive(s)) for s in sets)
        )
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            pa.array(digests),
            pa.array(hashes, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_hash", "hashes"])


def _assign_bucket_hubs(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add the bucket's ``hub`` to each remaining member.

    The hub is the member with the most collisions across all its buckets. It is the most central document in a
    cluster of variants, so the first pass finds nearly all edges.
    """
    colliding = with_group_aggregates(
        members, "bucket", "node", ["count(*) - 1 AS n_others"], "n_others > 0"
    )
    scored = materialize(
        colliding.selectExpr(
            "bucket", "node", "sum(n_others) OVER (PARTITION BY node) AS n_met"
        )
    )
    hub_expr = "max_by(node, struct(n_met, node)) AS hub"
    return materialize(
        with_group_aggregates(scored, "bucket", "node", [hub_expr]).drop("n_met")
    )


def _confirmed(pairs: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """Filter materialized ``(a, b)`` pairs by exact Jaccard similarity. The join key ``b`` may be heavily skewed."""
    with_set_a = pairs.join(shingles.toDF("a", "set_a"), "a")
    with_both_sets = lookup_join(
        with_set_a, shingles.toDF("b", "set_b"), "b", "a", "inner"
    )
    intersection_size = "size(array_intersect(set_a, set_b))"
    is_similar = f"{100 + min_percent}L * {intersection_size} >= {min_percent}L * (size(set_a) + size(set_b))"
    return with_both_sets.filter(is_similar).select("a", "b")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return non-hub members that share a bucket with a node in another component and were not compared with it."""
    labeled = _with_component(members.drop("hub"), components)
    mixed_expr = "min(component) < max(component) AS is_mixed"
    return (
        with_group_aggregates(labeled, "bucket", "node", [mixed_expr], "is_mixed")
        .select("node", "component")
        .distinct()
    )


def _select_prefix_shingles(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Select each node's shingles for prefix filtering (Xiao et al., 2008).

    A prefix shingle could be the rarest one shared with a matching node. If so, the overlap is bounded by the node's
    shingles from that one onward, which caps the other set's size at ``max_partner``. Boilerplate is too frequent to
    appear in a prefix, and the prefix of an outlier is filled by its own unique shingles.
    """
    exploded = nodes.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_holders"), "shingle")
    return materialize(
        with_group_aggregates(
            exploded, "shingle", "node", ["count(*) AS n_holders"], "n_holders > 1"
        )
        .withColumn("max_overlap", row_number().over(frequency_window))
        .filter(f"100L * max_overlap >= {min_percent} * size")
        .withColumn(
            "max_partner",
            expr(f"({100 + min_percent}L * max_overlap) div {min_percent} - size"),
        )
        .drop("n_holders", "max_overlap")
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and satisfy each other's size bound.

    Each shingle's largest component appears on only one side of the join, so its members are never paired with each
    other. That side is salted to handle skew.
    """
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("n"), F.min("size").alias("least_size"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n_components"),
            max_by("component", struct("n", "component")).alias("largest"),
            F.min("least_size").alias("least_size"),
            ceil(F.sum("n") / ROWS_PER_SALT).alias("n_salts"),
        )
        .filter("n_components > 1")
    )
    candidates = lookup_join(
        prefixes, materialize(shingle_stats), "shingle", "node", "inner"
    ).filter("max_partner >= least_size")
    replicated = candidates.filter("component <> largest").withColumn(
        "salt", expr("explode(sequence(0L, n_salts - 1))")
    )
    salted = candidates.withColumn("salt", pmod(xxhash64("node"), col("n_salts")))
    return (
        salted.alias("a")
        .join(replicated.alias("b"), ["shingle", "salt"])
        .filter("a.component < b.component OR a.component = a.largest")
        .filter("a.size <= b.max_partner AND b.size <= a.max_partner")
        .selectExpr("a.node AS a", "b.node AS b")
        .distinct()
    )
