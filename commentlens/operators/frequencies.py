"""Counts and shares of rows, labels and array elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lower,
    negative,
)

from commentlens.functions.times import utc_month_start, year_month
from commentlens.operators.partitioning import with_column_no_pushdown
from commentlens.operators.selection import first_n_rows


def row_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("n_rows"))


def retention_stats(df: DataFrame, condition: Column, *group_cols: str) -> DataFrame:
    """Count the rows that a filter keeps and drops. A null condition drops the row."""
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("n_total"), count_if(condition).alias("n_kept")
    )
    return counts.selectExpr(
        "*",
        "n_total - n_kept AS n_dropped",
        "try_divide(n_kept, n_total) AS kept_share",
    )


def label_share(df: DataFrame, label_col: str) -> DataFrame:
    """Count rows per non-null value of ``label_col``, with ``pct`` as the percentage of all non-null rows."""
    counts = row_counts(df.filter(isnotnull(label_col)), label_col)
    return counts.withColumn(
        "pct", col("n_rows") * 100 / counts.select(F.sum("n_rows")).scalar()
    )


def top_topics(df: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequent ``topics``, without normalization."""
    return _top_by_mentions(df.select(explode("topics").alias("topic")), "topic", n)


def top_keywords(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent ``keywords`` after lowercasing."""
    mentions = df.select(explode("keywords").alias("keyword"))
    return _top_by_mentions(
        mentions.select(lower("keyword").alias("keyword")), "keyword", n
    )


def _top_by_mentions(mentions: DataFrame, value_col: str, n: int) -> DataFrame:
    counts = (
        mentions.filter(isnotnull(value_col))
        .groupBy(value_col)
        .agg(count("*").alias("n_mentions"))
    )
    return first_n_rows(counts, [negative("n_mentions"), value_col], n)


def monthly_counts(
    df: DataFrame, time_col: str = "published_at", flag_col: str = "is_ai_related"
) -> DataFrame:
    """Compute ``n_false`` and ``n_true`` per UTC month, ignoring null flags and invalid times. Supports streaming."""
    with_month = with_column_no_pushdown(
        df.filter(isnotnull(flag_col)), "month", utc_month_start(time_col)
    ).filter("month IS NOT NULL")
    counts = with_month.groupBy("month").agg(
        count_if(~col(flag_col)).alias("n_false"), count_if(flag_col).alias("n_true")
    )
    return counts.select(year_month("month").alias("year_month"), "n_false", "n_true")


def monthly_share(
    df: DataFrame, time_col: str = "published_at", flag_col: str = "is_ai_related"
) -> DataFrame:
    """Return ``monthly_counts`` with each count's percentage of the monthly total."""
    return monthly_counts(df, time_col, flag_col).selectExpr(
        "*",
        "100 * n_false / (n_false + n_true) AS pct_false",
        "100 * n_true / (n_false + n_true) AS pct_true",
    )
