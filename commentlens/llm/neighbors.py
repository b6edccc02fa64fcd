"""Approximate nearest neighbor search using multi-probe LSH, ranked by exact Euclidean distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from commentlens.llm.multiprobe import BucketIndex, HashTables
from commentlens.sources.workspace import materialize, distribute_library

VALUES_PER_BLOCK = 1 << 22
TUNING_QUERIES = 100

_EXHAUSTIVE = HashTables(math.inf, n_tables=1, n_projections=1, n_probes=1)
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    tuning_queries: int = TUNING_QUERIES,
    tables: HashTables | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbors: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs require ``vec_id`` and ``embedding`` columns. The score is the exact Euclidean distance in double
    precision. Ties are broken by the smaller id, and a query's own id is excluded.

    Vectors are hash-partitioned by id into blocks of about ``VALUES_PER_BLOCK`` values, so duplicate vectors and hot
    buckets do not cause skew. Each task indexes one vector block, probes the most likely buckets for a query block,
    and computes exact distances to the merged candidates; buckets are never truncated. Queries with fewer than ``k``
    results fall back to exhaustive search. Unless ``tables`` is provided, the bucket width is tuned to the smallest
    that reaches ``target_recall`` on a sample of up to ``tuning_queries`` queries, whose ground truth takes one scan.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate ids resolve to the lexicographically smallest
    vector. If either input is empty, no rows are returned. Other columns are ignored.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k must be positive, and the target recall above 0 and at most 1."
        )
    distribute_library(vectors.sparkSession)
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    tables = tables or _tune_hash_tables(
        vectors, queries, k, target_recall, tuning_queries
    )
    neighbors = materialize(_search_blocks(vectors, queries, tables, k))
    fallback_queries = queries.join(
        neighbors.filter(col("rank") == k).selectExpr("query_id AS vec_id"),
        "vec_id",
        "left_anti",
    )
    if fallback_queries.isEmpty():
        return neighbors
    return _rank_top_k(
        neighbors.union(_search_blocks(vectors, fallback_queries, _EXHAUSTIVE, k))
        .drop("rank")
        .distinct(),
        k,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(
            "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", size("vector"))
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.select(
        "query_id", rank.alias("rank"), *scored.drop("query_id").columns
    ).filter(col("rank") <= k)


def _search_blocks(
    vectors: DataFrame, queries: DataFrame, tables: HashTables, k: int
) -> DataFrame:
    """Search every pair of query and vector blocks, then merge the results into a global top ``k`` per query."""

    def count_blocks(rows: DataFrame) -> int:
        return max(
            math.ceil(
                rows.selectExpr("coalesce(sum(length), 0)").first()[0]
                / VALUES_PER_BLOCK
            ),
            1,
        )

    def group_by_blocks(rows: DataFrame, hash_col: str, replica_col: str):
        return (
            rows.withColumn(
                hash_col, pmod(xxhash64("vec_id"), lit(n_blocks[hash_col])).cast("int")
            )
            .withColumn(
                replica_col, explode(sequence(lit(0), lit(n_blocks[replica_col] - 1)))
            )
            .groupBy("vector_block", "query_block", "length")
        )

    def search_block_pair(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _probe(vector_block, query_block, tables, k), _FOUND
        ).combine_chunks()

    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = {
        "vector_block": max(count_blocks(vectors), n_cores),
        "query_block": count_blocks(queries),
    }
    cogrouped = group_by_blocks(vectors, "vector_block", "query_block").cogroup(
        group_by_blocks(queries, "query_block", "vector_block")
    )
    return _rank_top_k(
        cogrouped.applyInArrow(
            search_block_pair, "query_id bigint, vec_id bigint, score double"
        ),
        k,
    )


def _probe(
    vectors: pa.Table, queries: pa.Table, tables: HashTables, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(vectors) or not len(queries):
        return
    ids, matrix = _ids_and_matrix(vectors)
    index = BucketIndex(tables, matrix)
    for query_id, query in zip(*_ids_and_matrix(queries)):
        rows, scores = _select_nearest(
            ids, matrix, index.candidates(query), query_id, query, k
        )
        yield pa.record_batch(
            [np.full(len(rows), query_id), ids[rows], scores], schema=_FOUND
        )


def _ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _select_nearest(
    ids: np.ndarray,
    matrix: np.ndarray,
    rows: np.ndarray,
    query_id: int,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` candidate rows nearest to the query."""
    rows = rows[ids[rows] != query_id]
    differences = matrix[rows]
    differences -= query
    distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
    if len(rows) > k:
        within_kth_distance = distances <= np.partition(distances, k - 1)[k - 1]
        rows = rows[within_kth_distance]
        distances = distances[within_kth_distance]
    top_k = np.lexsort((ids[rows], distances))[:k]
    return rows[top_k], distances[top_k]


def _tune_hash_tables(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float, n_queries: int
) -> HashTables:
    """Tune the bucket width by bisection. Wider buckets improve recall but produce more false positives."""
    sampled_rows = (
        queries.orderBy(xxhash64("vec_id"), "vec_id").limit(n_queries).collect()
    )
    sample = {row.vec_id: np.array(row.vector) for row in sampled_rows}
    scored = vectors.mapInArrow(
        partial(_find_exact_neighbors, sample, k),
        "query_id bigint, vec_id bigint, score double, vector array<double>",
    )
    ground_truth = (
        _rank_top_k(scored, k)
        .groupBy("query_id")
        .agg(collect_list("vector"), F.max("score"))
        .collect()
    )
    eval_set = [
        (sample[query_id], np.array(neighbors))
        for query_id, neighbors, _ in ground_truth
    ]
    radii = [radius for _, _, radius in ground_truth if 0 < radius < math.inf] or [1.0]

    def meets_target_recall(tables: HashTables) -> bool:
        hits = [
            np.isin(tables.buckets(neighbors), tables.probes(query)).any(axis=1)
            for query, neighbors in eval_set
        ]
        return not hits or np.concatenate(hits).mean() >= target_recall

    lower_bound, tables = min(radii) / 4, HashTables(16 * max(radii))
    while tables.width > 1.05 * lower_bound:
        trial = replace(tables, width=math.sqrt(lower_bound) * math.sqrt(tables.width))
        lower_bound, tables = (
            (lower_bound, trial)
            if meets_target_recall(trial)
            else (trial.width, tables)
        )
    return tables


def _find_exact_neighbors(
    sample: dict[int, np.ndarray], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact nearest neighbors of the sampled queries within each batch."""
    for batch in batches:
        for dim in {len(query) for query in sample.values()} & set(
            batch["length"].to_pylist()
        ):
            vectors = pa.table(batch).filter(batch["length"].to_numpy() == dim)
            ids, matrix = _ids_and_matrix(vectors)
            for query_id in (
                query_id for query_id, query in sample.items() if len(query) == dim
            ):
                rows, scores = _select_nearest(
                    ids, matrix, np.arange(len(ids)), query_id, sample[query_id], k
                )
                neighbors = pa.record_batch(
                    [np.full(len(rows), query_id), ids[rows], scores], schema=_FOUND
                )
                yield neighbors.append_column(
                    "vector", vectors["vector"].take(rows).combine_chunks()
                )
