"""Streaming jobs for model replies and labels. No watermarks are used, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode
from pyspark.sql.streaming import StreamingQuery

from commentlens.functions.lists import distinct_entries
from commentlens.functions.times import utc_week_start
from commentlens.operators.answers import best_answers
from commentlens.operators.frequencies import monthly_share
from commentlens.operators.partitioning import (
    repartition_if_needed,
    with_column_no_pushdown,
)
from commentlens.sources.workspace import distribute_library
from commentlens.streaming.runner import start_upserts


def track_best_answers(
    replies: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the best answer per comment. Comments whose status is not ``ok`` need a retry."""
    return start_upserts(
        best_answers(repartition_if_needed(replies)),
        ["comment_id"],
        output,
        checkpoint,
        interval,
    )


def track_monthly_share(
    labels: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the monthly share of labeled rows that are AI-related, excluding parse failures."""
    shares = monthly_share(labels.filter("raw_output IS NULL"))
    return start_upserts(shares, ["year_month"], output, checkpoint, interval)


def track_weekly_topics(
    labels: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of distinct comment counts per week and topic, ignoring duplicate deliveries.

    Stateless map-side deduplication runs before the shuffle so that a heavily duplicated comment cannot cause skew.
    """
    distribute_library(labels.sparkSession)
    mentions = (
        with_column_no_pushdown(
            labels.filter("raw_output IS NULL"),
            "week_start",
            utc_week_start("published_at"),
        )
        .filter("week_start IS NOT NULL")
        .select(
            "week_start",
            explode(distinct_entries("topics")).alias("topic"),
            "comment_id",
        )
    )
    counts = (
        mentions.mapInArrow(
            _distinct_per_batch, "week_start date, topic string, comment_id string"
        )
        .dropDuplicates()
        .groupBy("week_start", "topic")
        .agg(count("*").alias("n_comments"))
    )
    return start_upserts(counts, ["week_start", "topic"], output, checkpoint, interval)


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
