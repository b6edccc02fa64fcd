"""Streaming queries that process all available files of a source table and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.models.offline import StoredReplies
from commentlens.operators.answers import LABELS
from commentlens.plans.inputs import load_offline_model
from commentlens.session import apply_defaults
from commentlens.sources.dataset import SCHEMAS, load, table_path
from commentlens.sources.tables import read_table
from commentlens.sources.workspace import new_folder_path
from commentlens.streaming import comments, labels
from commentlens.streaming.runner import read_parquet_stream

FILES_PER_CORE = 8


def screen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen comment files as they arrive, appending each clean comment exactly once."""
    output_path, checkpoint_path = _new_stream_paths(spark, "clean-comments")
    model = StoredReplies(load(spark, data_dir, "screen_replies"))
    comments.screen_stream(
        _read_table_stream(spark, data_dir, "raw_comments"),
        model,
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return read_table(spark, output_path)


def stream_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each video's ten most-liked comments as comments arrive."""
    output_path, checkpoint_path = _new_stream_paths(spark, "top-comments")
    comments.track_top_comments(
        _read_table_stream(spark, data_dir, "raw_comments"),
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return read_table(spark, output_path).select(
        "video_id", "place", "row_no", "comment_id", "like_count", "n_seen"
    )


def stream_classify_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label new comments as they arrive, skipping refetched ones to avoid repeated inference costs."""
    output_path, checkpoint_path = _new_stream_paths(spark, "new-labels")
    stream_df = _read_table_stream(spark, data_dir, "raw_comments")
    model = load_offline_model(spark, data_dir)
    existing_df = load(spark, data_dir, "labeled_comments")
    comments.classify_new_comments(
        stream_df, model, output_path, checkpoint_path, existing_df
    ).awaitTermination()
    return read_table(spark, output_path).select(
        "comment_id", "row_no", "video_id", *LABELS
    )


def stream_batch_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse replies as they arrive, tracking the best answer and attempt count for each comment."""
    output_path, checkpoint_path = _new_stream_paths(spark, "best-answers")
    labels.track_best_answers(
        _read_table_stream(spark, data_dir, "batch_replies"),
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return read_table(spark, output_path)


def stream_monthly_ai_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly share of AI-related comments as labels arrive."""
    output_path, checkpoint_path = _new_stream_paths(spark, "monthly-share")
    labels.track_monthly_share(
        _read_table_stream(spark, data_dir, "labeled_comments"),
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return read_table(spark, output_path).drop("pct_false")


def stream_weekly_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly topic counts as labels arrive, deduplicating redelivered comments."""
    output_path, checkpoint_path = _new_stream_paths(spark, "weekly-topics")
    labels.track_weekly_topics(
        _read_table_stream(spark, data_dir, "labeled_comments"),
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return read_table(spark, output_path)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    max_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    return read_parquet_stream(
        apply_defaults(spark),
        table_path(data_dir, table_name),
        SCHEMAS[table_name],
        files_per_batch=max_files,
    )


def _new_stream_paths(spark: SparkSession, stream_name: str) -> tuple[str, str]:
    stream_dir = new_folder_path(spark, stream_name)
    return f"{stream_dir}/table", f"{stream_dir}/checkpoint"
