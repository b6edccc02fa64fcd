"""Queries that join labelled comments with video metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.jobs.report import write_report
from commentlens.operators.catalog import attach_metadata
from commentlens.operators.report import ROWS_PER_PAGE, build_report_sections
from commentlens.sources.dataset import load
from commentlens.sources.workspace import new_folder_path


def attach_video_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each labelled comment with its video's title and channel."""
    enriched_df = attach_metadata(
        load(spark, data_dir, "labeled_comments"),
        load(spark, data_dir, "videos"),
        "row_no",
    )
    return enriched_df.select(
        "row_no",
        "comment_id",
        "video_id",
        "is_ai_related",
        "title",
        "channel_title",
        "is_listed",
    )


def video_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HTML report for all labelled videos, paginated so a browser can load it, and return its sections."""
    labels_df = load(spark, data_dir, "labeled_comments")
    videos_df = load(spark, data_dir, "videos")
    report = write_report(
        labels_df,
        videos_df,
        new_folder_path(spark, "report"),
        n_videos=None,
        rows_per_page=ROWS_PER_PAGE,
    )
    return build_report_sections(report.rows)
