"""Streaming jobs for raw comments. No watermarks are used because a comment may be ingested years after it was posted.

Tables that hold streaming state are partitioned by a hash of the key, so small micro-batches can prune partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from commentlens.models.base import Model
from commentlens.operators.labeling import classify_comments
from commentlens.operators.screening import (
    CLEAN_COLUMNS,
    filter_min_words,
    screen_batch,
)
from commentlens.operators.selection import (
    COMMENTS_PER_VIDEO,
    dedup_keep_first,
    top_comments,
)
from commentlens.sources.csv_files import (
    COMMENT_COLUMNS,
    CsvFile,
    Source,
    read_records,
    typed_rows,
)
from commentlens.sources.tables import SavedTable
from commentlens.sources.workspace import materialize
from commentlens.streaming.runner import stream_csv_file_paths, get_batch_tag, start

BUCKET_COLUMN = "key_part"
N_BUCKETS = 16


def screen_stream(
    comments: DataFrame,
    model: Model,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append comments that pass screening to a table partitioned by source language, with exactly-once semantics."""
    return _start_screening(
        comments,
        lambda batch_df, n_files: (batch_df, n_files),
        model,
        output,
        checkpoint,
        interval,
    )


def screen_arriving_files(
    spark: SparkSession,
    sources: Sequence[Source],
    model: Model,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``screen_stream``, for language-tagged folders of plain comment CSVs. ``row_no`` follows arrival order."""

    def read_batch(batch_df: DataFrame, n_files: int) -> tuple[DataFrame, int]:
        new_files = sorted(CsvFile(*row) for row in batch_df.collect())
        records = read_records(spark, new_files).withColumn(
            "file_no", col("file_no") + n_files
        )
        return typed_rows(records, COMMENT_COLUMNS), n_files + len(new_files)

    return _start_screening(
        stream_csv_file_paths(spark, sources, files_per_batch),
        read_batch,
        model,
        output,
        checkpoint,
        interval,
    )


def _start_screening(
    stream: DataFrame,
    read_batch: Callable[[DataFrame, int], tuple[DataFrame, int]],
    model: Model,
    output: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start the screening query. ``read_batch`` maps (micro-batch, running file count) to (comments, updated count)."""
    table = SavedTable(stream.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_df.sparkSession, checkpoint, batch_id)
        last_tag, n_files = table.last_tag() if table.publish() else (None, 0)
        if tag != last_tag:
            comments, n_files = read_batch(batch_df, n_files)
            table.append(
                screen_batch(comments, model).select(*CLEAN_COLUMNS),
                "source_lang",
                [tag, n_files],
            )

    return start(stream.writeStream.foreachBatch(process_batch), checkpoint, interval)


def track_top_comments(
    comments: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    k: int = COMMENTS_PER_VIDEO,
) -> StreamingQuery:
    """Maintain each video's top ``k`` rows by likes, with their rank (``place``) and its row count (``n_seen``).

    The output table holds the state: each micro-batch is ranked together with the existing top rows of its videos.
    Unlike a stateful operator, this prunes rows before the shuffle, which limits skew from viral videos.
    """
    table = SavedTable(comments.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_df.sparkSession, checkpoint, batch_id)
        if table.last_tag() == tag:
            return
        counts = batch_df.groupBy("video_id").agg(count("*").alias("n_seen"))
        if table.exists():
            counts = materialize(counts)
            existing = materialize(_read_rows_for_keys(table, counts, "video_id"))
            batch_df = batch_df.unionByName(existing.drop("place", "n_seen"))
            combined_counts = counts.unionByName(
                existing.filter("place = 1").select("video_id", "n_seen")
            )
            counts = combined_counts.groupBy("video_id").agg(
                F.sum("n_seen").alias("n_seen")
            )
        updates = top_comments(batch_df, k).join(counts, "video_id")
        table.upsert(
            _repartition_by_bucket(updates, "video_id"),
            ["video_id"],
            BUCKET_COLUMN,
            tag,
        )

    return start(comments.writeStream.foreachBatch(process_batch), checkpoint, interval)


def classify_new_comments(
    comments: DataFrame,
    model: Model,
    output: str,
    checkpoint: str,
    previous_labels: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify comments that meet the minimum word count and are not in ``previous_labels``.

    Comments are deduplicated by keeping the lowest ``row_no``. If files arrive in load order, writes are append-only
    and each comment incurs inference cost once. A late-arriving row with a lower ``row_no`` is upserted over the
    existing one. Replaying a micro-batch after a restart adds no rows.
    """
    table = SavedTable(comments.sparkSession, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pending = materialize(dedup_keep_first(batch_df, "comment_id", ["row_no"]))
        needs_upsert = False
        ids = pending.select("comment_id")
        if previous_labels is not None:
            # Semi-join on this batch's IDs first to avoid shuffling the full label history when the batch is small.
            labeled_ids = (
                previous_labels.select("comment_id")
                .join(ids, "comment_id", "left_semi")
                .distinct()
            )
            pending = pending.join(labeled_ids, "comment_id", "left_anti")
        if table.exists():
            existing = _read_rows_for_keys(table, ids, "comment_id").selectExpr(
                "comment_id", "row_no AS _saved_row_no"
            )
            pending = materialize(
                pending.join(existing, "comment_id", "left").filter(
                    "coalesce(row_no < _saved_row_no, true)"
                )
            )
            needs_upsert = not pending.filter("_saved_row_no IS NOT NULL").isEmpty()
        labels = _repartition_by_bucket(
            classify_comments(pending.select(*batch_df.columns), model), "comment_id"
        )
        if needs_upsert:
            table.upsert(labels, ["comment_id"], BUCKET_COLUMN)
        else:
            table.append(labels, BUCKET_COLUMN)

    return start(
        filter_min_words(comments).writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _with_bucket(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, pmod(F.hash(key), lit(N_BUCKETS)))


def _repartition_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the hash bucket column and rebalance on it to reduce the number of files per commit."""
    return _with_bucket(df, key).hint("rebalance", BUCKET_COLUMN)


def _read_rows_for_keys(table: SavedTable, keys_df: DataFrame, key: str) -> DataFrame:
    """Read the rows whose key is in ``keys_df``, scanning only the matching bucket partitions."""
    buckets = [
        bucket
        for (bucket,) in _with_bucket(keys_df, key)
        .select(BUCKET_COLUMN)
        .distinct()
        .collect()
    ]
    return (
        table.read()
        .filter(col(BUCKET_COLUMN).isin(buckets))
        .drop(BUCKET_COLUMN)
        .join(keys_df.select(key), key, "left_semi")
    )
