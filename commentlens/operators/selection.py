"""Row selection: top-k per group, deduplication, pending-row filtering and random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    collect_list,
    desc_nulls_last,
    lit,
    md5,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from commentlens.functions.text import null_to_empty
from commentlens.operators.ordering import with_global_row_number
from commentlens.operators.partitioning import lookup_join

COMMENTS_PER_VIDEO = 10
MAX_ROWS_IN_ONE_TASK = 100_000


def order_by_likes() -> list[Column]:
    """Return sort expressions for descending like count, with nulls last and ties broken by load order."""
    return [desc_nulls_last("like_count"), asc("row_no")]


def top_k_per_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only its local top
    ``k`` rows per group before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k:d}")


def top_comments(comments: DataFrame, k: int = COMMENTS_PER_VIDEO) -> DataFrame:
    """Return the ``k`` most-liked rows per video, ranked in ``place``. Rows with a null ``video_id`` are dropped."""
    return top_k_per_group(
        comments.filter("video_id IS NOT NULL"), "video_id", order_by_likes(), k
    )


def dedup_keep_first(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping all columns of the first row according to ``order_by``."""
    return top_k_per_group(df, key, order_by, 1, "_place").drop("_place")


def filter_pending_rows(
    df: DataFrame, processed: DataFrame, key: str = "comment_id"
) -> DataFrame:
    """Return the rows whose string ``key`` is not in ``processed``.

    Null keys are treated as empty strings; otherwise they would never match and would stay pending forever.
    """
    processed_keys = processed.select(null_to_empty(key).alias("_key")).distinct()
    return lookup_join(
        df.withColumn("_key", null_to_empty(key)),
        processed_keys,
        "_key",
        "row_no",
        "left_anti",
    ).drop("_key")


def limit_rows(
    df: DataFrame, n: int | None, order_by: Sequence[Column | str] = ("row_no",)
) -> DataFrame:
    """Return the first ``n`` rows, or all rows if ``n`` is None or not positive.

    Spark's ``limit`` moves the result to a single partition, so large limits filter on a global row number instead.
    """
    if not n or n <= 0:
        return df
    if n <= MAX_ROWS_IN_ONE_TASK:
        return df.orderBy(*order_by).limit(n)
    return (
        with_global_row_number(df, order_by, "_position")
        .filter(f"_position <= {n:d}")
        .drop("_position")
    )


def first_n_rows(
    df: DataFrame, sort_cols: Sequence[Column | str], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order of ``sort_cols``, with their 1-based rank in ``rank_col``."""
    top_n = (
        df.select(struct(*sort_cols).alias("key"), struct("*").alias("row"))
        .orderBy("key")
        .limit(n)
    )
    ranking = top_n.agg(sort_array(collect_list(struct("key", "row"))).alias("ranking"))
    return ranking.select(posexplode("ranking.row")).selectExpr(
        f"pos + 1 AS {rank_col}", "col.*"
    )


def sample_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Sample ``min(n, count)`` rows uniformly without replacement, based only on the seed and row content.

    Each row gets an exponentially distributed sort key, and the ``n`` smallest are selected. Duplicate rows have the
    same hash, so they are counted and the keys of their first ``n`` copies are generated as order statistics.
    """
    hashed = df.withColumn("_content", md5(to_json(struct("*"))))
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed:d}L, _content, step), 11) + 0.5D) / pow(2, 53)"
    sort_key_sql = f"aggregate(sequence(1, _copy), 0D, (total, step) -> total - ln({uniform_sql}) / (count - step + 1))"
    sampled = (
        hashed.groupBy("_content")
        .count()
        .selectExpr("*", f"explode(sequence(1, least(count, {max(n, 1):d}))) AS _copy")
        .selectExpr("_content", "_copy", f"{sort_key_sql} AS _wait")
        .orderBy("_wait", "_content")
        .limit(n)
    )
    return hashed.join(broadcast(sampled), "_content").distinct().select(*df.columns)


def sample_per_group(
    df: DataFrame, key: str, id_col: str, n: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``n`` rows uniformly from each group. ``id_col`` must be unique within a group."""
    row_hash = xxhash64(lit(seed), key, id_col)
    return top_k_per_group(df, key, [row_hash, id_col], n, "_place").drop("_place")
