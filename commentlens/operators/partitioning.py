"""Balance work across tasks by repartitioning small inputs and salting skewed join keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from commentlens.sources.sizes import (
    scan_uses_all_cores,
    input_bytes,
    is_broadcastable,
    shuffle_partitions,
    max_partition_bytes,
)
from commentlens.sources.workspace import materialize

ROWS_PER_SALT = 1_000
MAX_HOT_KEYS = 10_000
_TASKS_PER_SKETCH = 100


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a streaming input, or one whose scan would leave cores idle. Large batch inputs are not shuffled."""
    if not rows.isStreaming and scan_uses_all_cores(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def repartition_for_expansion(rows: DataFrame, growth: int) -> DataFrame:
    """Repartition so that each partition is about the size of one input split after expanding ``growth`` times."""
    n_partitions = _partition_count_for_expansion(rows, growth)
    return (
        rows.repartition(n_partitions)
        if n_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` for reuse or size estimation, unless the input is small enough to broadcast."""
    return rows if is_broadcastable(rows) else materialize(rows)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once, at this point in the query plan.

    Predicate pushdown moves a filter on a regular column down to the scan, duplicating the column's expression.
    Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(value)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "left",
    growth: int = 0,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` table with one row per key.

    A small lookup is broadcast. Otherwise, hot keys and null keys are salted using ``salt_by``, which must vary
    within a key, and the lookup row is replicated for each salt. All other keys join as usual. Detecting hot keys
    requires an extra scan of ``rows``. Streaming inputs cannot be scanned in advance, so their skew handling is left
    to adaptive query execution.

    ``growth`` estimates the in-memory size of ``rows`` as a multiple of the lookup's file size. When set, the salted
    join uses enough partitions to sort without spilling.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    if rows.isStreaming:
        return rows.join(lookup, key, how)
    max_salts = 4 * shuffle_partitions(rows.sparkSession)
    hot_keys = broadcast(_find_hot_keys(rows, key, max_salts))
    n_salts = expr(f"if({key} IS NULL, {max_salts}, coalesce(_n_salts, 1))")
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    n_partitions = _partition_count_for_expansion(lookup, growth)
    if n_partitions > shuffle_partitions(rows.sparkSession):
        salted, replicated = (
            df.repartition(n_partitions, key, col("_salt").cast("bigint"))
            for df in (salted, replicated)
        )
    return (
        salted.drop("_n_salts")
        .join(replicated.drop("_n_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _partition_count_for_expansion(rows: DataFrame, growth: int) -> int:
    spark = rows.sparkSession
    return math.ceil(
        growth
        * min(input_bytes(rows) / max_partition_bytes(spark), shuffle_partitions(spark))
    )


def _find_hot_keys(rows: DataFrame, key: str, max_salts: int) -> DataFrame:
    """Find the most frequent keys and their salt counts, using top-k sketches to avoid shuffling every key.

    The estimates affect only partitioning, not the join result. They are materialised so that both sides of the join
    use the same salt counts.
    """
    return materialize(
        rows.filter(isnotnull(key))
        .select(key, expr(f"spark_partition_id() div {_TASKS_PER_SKETCH} AS _tasks"))
        .groupBy("_tasks")
        .agg(expr(f"approx_top_k({key}, {MAX_HOT_KEYS}, {MAX_HOT_KEYS}) AS leaders"))
        .select(inline("leaders"))
        .groupBy("item")
        .agg(expr(f"ceil(sum(count) / {ROWS_PER_SALT}) AS wanted"))
        .filter("wanted > 1")
        .orderBy(desc("wanted"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(f"item AS {key}", f"least(wanted, {max_salts}) AS _n_salts")
    )
