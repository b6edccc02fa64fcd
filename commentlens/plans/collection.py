"""Queries that ingest, validate and maintain the raw comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.jobs import maintenance
from commentlens.operators import exports, progress, sketches
from commentlens.sources.dataset import load, table_path
from commentlens.sources.tables import read_table
from commentlens.sources.workspace import new_folder_path


def read_comment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into one typed table, dropping malformed records."""
    return exports.parse_comments(
        exports.split_records(load(spark, data_dir, "comment_exports"))
    )


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that lenient parsing keeps, pads and skips per file, and quarantine the skipped ones."""
    return maintenance.audit_exports(
        load(spark, data_dir, "comment_exports"),
        new_folder_path(spark, "skipped-records"),
    )


def validate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid comments to separate tables, and return the invalid ones with their failed checks."""
    comments = read_table(spark, table_path(data_dir, "raw_comments"))
    tables = maintenance.validate_comments(
        comments, new_folder_path(spark, "checked-comments")
    )
    return tables["quarantine"].select("row_no", "comment_id", "problems")


def sort_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all comments sorted by video and likes, and return each row with its global position."""
    sorted_comments = maintenance.sort_comments(
        load(spark, data_dir, "raw_comments"), new_folder_path(spark, "sorted-comments")
    )
    return sorted_comments.select(
        "row_no", "place", "video_id", "comment_id", "like_count"
    )


def merge_comment_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched comments, one batch at a time, into a table of each comment's latest text and likes."""
    fetches = load(spark, data_dir, "raw_comments")
    return maintenance.backfill_fetches(
        fetches, new_folder_path(spark, "current-comments")
    ).drop("published_at")


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct comments and distinct videos, per source language and overall."""
    return progress.collection_counts(load(spark, data_dir, "raw_comments"))


def approx_monthly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of comments and commented videos, per language and month and overall."""
    columns_by_alias = {"est_comments": "comment_id", "est_videos": "video_id"}
    comments = load(spark, data_dir, "raw_comments")
    return sketches.approx_distinct_by_month(
        comments, "source_lang", "published_at", columns_by_alias
    )
