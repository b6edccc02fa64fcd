"""Single-pass approximate aggregations using mergeable sketches, with bounded memory and known error."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
)

from commentlens.functions.times import utc_month_start, year_month
from commentlens.operators.partitioning import with_column_no_pushdown

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return the percentile ``estimate`` and exact ``n_values`` for each ``measure`` (column name) and ``pct``."""
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries_sql = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n_values,
                   percentile_approx({name}, array({probabilities_sql}), {math.ceil(1 / rank_error)}) AS estimates)"""
        for name in columns
    )
    return (
        df.selectExpr(f"inline(array({summaries_sql}))")
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .selectExpr("measure", "pct", "n_values", "get(estimates, index) AS estimate")
    )


def approx_distinct_by_month(
    df: DataFrame, group_col: str, time_col: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per group and UTC month, with group totals under the month ``all``.

    ``distinct_cols`` maps each output column to the input column to count. Totals are computed by merging the
    monthly sketches, so the input is scanned once. Rows without a valid timestamp are dropped.
    """
    with_month = with_column_no_pushdown(df, "month", utc_month_start(time_col)).filter(
        "month IS NOT NULL"
    )
    sketches = (
        hll_sketch_agg(column, _REGISTER_BITS).alias(name)
        for name, column in distinct_cols.items()
    )
    monthly = with_month.groupBy(group_col, "month").agg(
        count("*").alias("n_rows"), *sketches
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in distinct_cols
    )
    return (
        monthly.withColumn(
            "year_month", explode(array(year_month("month"), lit("all")))
        )
        .groupBy(group_col, "year_month")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def frequent_items(
    df: DataFrame, group_col: str, item_col: str, support: float = 0.002
) -> DataFrame:
    """Return the items that make up at least ``support`` of their group, with estimated counts in ``est_uses``.

    Items below half of ``support`` are never reported. The sketch's frequency error is at most 3.5 divided by the
    number of tracked items, which is chosen to keep the error below a quarter of ``support``.
    """
    max_items_tracked = math.ceil(16 / support)
    top_items = expr(
        f"approx_top_k({item_col}, {math.ceil(2 / support)}, {max_items_tracked})"
    )
    return (
        df.groupBy(group_col)
        .agg(count("*").alias("n_total"), top_items.alias("leaders"))
        .select(group_col, "n_total", inline("leaders").alias(item_col, "est_uses"))
        .filter(f"est_uses >= {0.75 * support!r}D * n_total")
        .drop("n_total")
    )
