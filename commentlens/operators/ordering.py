"""Compute global row numbers and running totals without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
)

from commentlens.sources.sizes import is_broadcastable
from commentlens.sources.workspace import materialize

SORT_KEY = "sort_key"

# monotonically_increasing_id() stores the row index within a partition in the low bits and the partition ID above them.
_ROW_BITS = 33


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort across range partitions and add a monotonically increasing, non-consecutive ``sort_key``."""
    return df.orderBy(*order_by).withColumn(SORT_KEY, monotonically_increasing_id())


def add_row_numbers_from_sort_key(
    materialized: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``sort_key`` in the materialised output of ``sort_rows`` with 1-based row numbers.

    The input must be materialised because Spark resamples the range boundaries each time it sorts. Only one count
    per partition is collected to the driver.
    """
    partition_id = shiftright(SORT_KEY, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    start = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return materialized.withColumn(
        output_col, start + pmod(SORT_KEY, lit(1 << _ROW_BITS))
    ).drop(SORT_KEY)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by ``order_by``, which must have no ties."""
    return add_row_numbers_from_sort_key(
        materialize(sort_rows(df, order_by)), output_col
    )


def cumulative_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``n_equal``, ``n_at_most`` and the group's ``n_total`` for each non-null group and value.

    Large inputs are range-partitioned and summed per partition, so no single task has to process a large group.
    """
    counts = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, value_col)
        .agg(count("*").alias("n_equal"))
    )
    if is_broadcastable(df):
        return counts.withColumns(
            {
                "n_at_most": _running_sum("n_equal", [group_col], value_col),
                "n_total": _group_sum("n_equal", group_col),
            }
        )
    partitioned = materialize(
        counts.repartitionByRange(group_col, value_col).withColumn(
            "band", spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(group_col, "band").agg(
        F.sum("n_equal").alias("n_inside")
    )
    offsets = partition_totals.select(
        group_col,
        "band",
        (_running_sum("n_inside", [group_col], "band") - col("n_inside")).alias(
            "n_below"
        ),
        _group_sum("n_inside", group_col).alias("n_total"),
    )
    n_at_most = col("n_below") + _running_sum("n_equal", [group_col, "band"], value_col)
    return partitioned.join(offsets, [group_col, "band"]).select(
        group_col, value_col, "n_equal", n_at_most.alias("n_at_most"), "n_total"
    )


def _running_sum(value_col: str, partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window)


def _group_sum(value_col: str, group_col: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(group_col))
