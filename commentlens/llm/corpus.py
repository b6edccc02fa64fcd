"""Shared helpers for corpus operators. A corpus is any DataFrame with the columns ``doc_id`` and ``text``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from commentlens.session import apply_defaults
from commentlens.sources.dataset import table_path
from commentlens.sources.workspace import materialize, distribute_library

MAX_BROADCAST_IDS = 2_000_000
ARROW_BATCH_BYTES = 2 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus directory."""
    return apply_defaults(spark).read.parquet(table_path(data_dir, name))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the Python workers and limit Arrow batches to about ``ARROW_BATCH_BYTES``.

    Spark's default batches hold up to 64 MB of text. The JVM and the worker each keep several off-heap copies of a
    batch, and much of that memory remains allocated during later jobs. A text larger than the limit is not split. The
    setting persists for the session, and an existing user setting is not overridden.
    """
    distribute_library(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def tokenize_words(text: str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text produces an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in the single-column DataFrame ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in the single-column DataFrame ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting up to ``MAX_BROADCAST_IDS`` ids to avoid a shuffle. Larger sets are shuffled."""
    distinct_ids = materialize(ids.toDF("listed_id").dropna().distinct())
    if distinct_ids.count() <= MAX_BROADCAST_IDS:
        distinct_ids = broadcast(distinct_ids)
    return docs.join(distinct_ids, docs["doc_id"] == distinct_ids["listed_id"], how)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    agg_exprs: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add the SQL aggregates ``agg_exprs`` per ``key`` to each row, keeping only groups that satisfy ``having``.

    A window function would send all rows for a key to one task. To avoid that skew, this uses partial aggregation and
    a join with 64 salts, replicating each key's aggregates only to the salts it uses. ``rows`` is scanned twice.
    """
    salted = rows.withColumn("salt", expr(f"int(xxhash64({salt_by}) & 63)"))
    agg_df = (
        salted.groupBy(key)
        .agg(*map(expr, ["bit_or(shiftleft(1L, salt)) AS salts", *agg_exprs]))
        .filter(having)
    )
    replicated = agg_df.withColumn("salt", expr("explode(sequence(0, 63))")).filter(
        "getbit(salts, salt) = 1"
    )
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt", "salts")


def long_array(values: Iterable[int]) -> Column:
    """Return a constant ``array<bigint>`` that is cheap to build even with one entry per partition of a huge table."""
    return regexp_extract_all(lit(" ".join(map(str, values))), lit(r"\S+"), 0).cast(
        "array<bigint>"
    )


def with_global_offset(df: DataFrame) -> DataFrame:
    """Convert each row's ``start`` from an offset within its ``partition`` to a global offset.

    This is the second pass of a prefix sum over ``n_tokens``; only one total per partition is collected. ``df`` must
    be materialized so that retried tasks see the same partitions that were summed.
    """
    totals = dict(df.groupBy("partition").agg(F.sum("n_tokens")).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return df.withColumn(
        "start", get(long_array(offsets), col("partition")) + col("start")
    ).drop("partition")
