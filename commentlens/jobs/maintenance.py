"""Maintenance jobs for the comment and label tables: validate, sort, audit and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, max_by, struct

from commentlens.operators import exports
from commentlens.operators.answers import merge_answers
from commentlens.operators.ordering import add_row_numbers_from_sort_key, sort_rows
from commentlens.operators.selection import order_by_likes
from commentlens.operators.validation import with_comment_problems
from commentlens.sources.tables import SavedTable


def validate_comments(comments: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Validate the comments and write each row to either ``valid`` or, with its ``problems``, ``quarantine``.

    Both are ``status`` partitions of a single write to ``output_path``, so they take one pass and commit together.
    """
    validated = with_comment_problems(comments).selectExpr(
        "*", "if(size(problems) = 0, 'valid', 'quarantine') AS status"
    )
    saved = SavedTable(comments.sparkSession, output_path).replace(
        validated, partition_by="status"
    )
    return {
        "valid": saved.filter("status = 'valid'").drop("status", "problems"),
        "quarantine": saved.filter("status = 'quarantine'").drop("status"),
    }


def audit_exports(export_files: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the records that a lenient load keeps, pads and skips per CSV file, and quarantine the skipped ones."""
    records = exports.split_records(export_files)
    SavedTable(records.sparkSession, quarantine_path).replace(
        exports.skipped_records(records)
    )
    return exports.audit_records(records)


def sort_comments(comments: DataFrame, output_path: str) -> DataFrame:
    """Write the comments sorted by video and likes, and return them with a global row number in ``place``."""
    sorted_comments = sort_rows(
        comments, [asc_nulls_last("video_id"), *order_by_likes()]
    )
    return add_row_numbers_from_sort_key(
        SavedTable(comments.sparkSession, output_path).replace(sorted_comments), "place"
    )


def upsert_fetches(table: SavedTable, batch: DataFrame) -> None:
    """Upsert a batch of fetched rows into a table that holds the latest fetch of each comment.

    The upsert is idempotent and batches may arrive out of order. Only comments present in the batch are written.
    """
    candidates = batch.withColumn("first_fetched_at", col("fetched_at"))
    if table.exists():
        candidates = candidates.unionByName(
            table.read().join(
                batch.select("comment_id").distinct(), "comment_id", "left_semi"
            )
        )
    payload = struct(*(name for name in batch.columns if name != "comment_id"))
    latest = candidates.groupBy("comment_id").agg(
        max_by(payload, struct("fetched_at", "row_no")).alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    table.upsert(
        latest.select("comment_id", "latest.*", "first_fetched_at"), ["comment_id"]
    )


def backfill_fetches(
    fetches: DataFrame, output_path: str, n_batches: int = 3
) -> DataFrame:
    """Upsert historical fetches in ``n_batches`` ranges of ``row_no``, so a failure loses at most one batch of work."""
    table = SavedTable(fetches.sparkSession, output_path)
    min_row_no, max_row_no = fetches.selectExpr(
        "coalesce(min(row_no), 0)", "coalesce(max(row_no), 0)"
    ).first()
    batch_size = (max_row_no - min_row_no) // n_batches + 1
    for start in range(min_row_no, max_row_no + 1, batch_size):
        upsert_fetches(
            table,
            fetches.filter(
                col("row_no").between(start, min(start + batch_size - 1, max_row_no))
            ),
        )
    table.compact()
    return table.read()


def merge_logged_answers(labels_path: str, batch_replies: DataFrame) -> DataFrame:
    """Merge logged answers into a saved label table and overwrite it; see ``merge_answers``."""
    table = SavedTable(batch_replies.sparkSession, labels_path)
    return table.replace(merge_answers(table.read(), batch_replies))
