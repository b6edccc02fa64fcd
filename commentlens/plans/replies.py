"""Queries over the logs of raw model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.jobs.maintenance import merge_logged_answers
from commentlens.operators import answers
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.operators.transcripts import score_replies
from commentlens.sources.dataset import load, save
from commentlens.sources.tables import SavedTable
from commentlens.sources.workspace import new_folder_path


def extract_reply_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload from each free-text reply, and report its type under strict parsing."""
    parsed_df = answers.with_reply_json(_load_batch_replies(spark, data_dir))
    return parsed_df.selectExpr(
        "batch_id", "payload", "kind", "array_size(answers) AS n_elements"
    )


def align_batch_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged answers to comments by position, with defaults and a failure reason for invalid answers."""
    return answers.parse_logged_answers(_load_batch_replies(spark, data_dir)).drop(
        "replied_at"
    )


def parse_group_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse video labels from logged replies that contain reasoning followed by a single JSON object."""
    return answers.read_object_replies(
        repartition_if_needed(load(spark, data_dir, "group_replies"))
    )


def score_logged_transcript_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logged transcript replies as scored videos, with confidence scores from their token probabilities."""
    return save(
        score_replies(
            repartition_if_needed(load(spark, data_dir, "transcript_replies"))
        ),
        "scored-videos",
    )


def reply_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelling model's answer failure rate by day and prompt size."""
    return answers.failure_rates(_load_batch_replies(spark, data_dir))


def answer_position_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a comment's position in the prompt affects the model's answer."""
    return answers.position_effects(_load_batch_replies(spark, data_dir))


def merge_batch_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged answers into a copy of the saved labels: insert new comments and update failed ones."""
    output_path = new_folder_path(spark, "merged-labels")
    SavedTable(spark, output_path).append(load(spark, data_dir, "labeled_comments"))
    merged_df = merge_logged_answers(output_path, _load_batch_replies(spark, data_dir))
    return merged_df.select("comment_id", *answers.LABELS, "raw_output", "outcome")


def _load_batch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(load(spark, data_dir, "batch_replies"))
