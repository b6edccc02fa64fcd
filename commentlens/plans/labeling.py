"""Queries that select comments for labelling, label them, and report progress."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from commentlens.jobs import classify as jobs
from commentlens.jobs.requests import export_requests
from commentlens.jobs.settings import CUE_TERMS_PREFIX, LabelSettings
from commentlens.models import tasks
from commentlens.models.offline import StoredReplies
from commentlens.operators import bias, labeling, progress
from commentlens.operators.answers import LABELS
from commentlens.operators.screening import clean_comments
from commentlens.operators.selection import filter_pending_rows, top_comments
from commentlens.plans.inputs import load_offline_model
from commentlens.sources import files
from commentlens.sources.dataset import load, load_guide, table_path
from commentlens.sources.tables import SavedTable
from commentlens.sources.workspace import new_folder_path

TRIAL_ROWS = 1_000
TRIAL_PROMPTS_PER_SAVE = 200
_LABELLED_COLUMNS = (
    "row_no",
    "comment_id",
    "video_id",
    "text",
    "like_count",
    "published_at",
    *LABELS,
    "raw_output",
)


def top_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-liked comments for each video."""
    top_df = top_comments(load(spark, data_dir, "raw_comments"))
    return top_df.select(
        "video_id", "place", "row_no", "comment_id", "text", "like_count"
    )


def pending_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top comments with no saved label, which a resumed run would process."""
    return _load_pending_comments(spark, data_dir).select(
        "row_no", "comment_id", "video_id", "place", "like_count"
    )


def batch_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch pending comments into numbered prompts in video and rank order: five per prompt, 100 prompts per save."""
    pending_df = _load_pending_comments(spark, data_dir).select(
        "video_id", "place", "comment_id", "text"
    )
    return labeling.build_numbered_prompts(pending_df, ["video_id", "place"])


def classify_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each video's ten most-liked comments with the offline model, and save them."""
    return jobs.classify(spark, _build_offline_settings(spark, data_dir)).select(
        *_LABELLED_COLUMNS
    )


def classify_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume labelling on a copy of the saved labels, writing in several batches. ``is_new`` flags appended rows."""
    settings = replace(_build_offline_settings(spark, data_dir), min_saves=3)
    existing_df = load(spark, data_dir, "labeled_comments").withColumn(
        "is_new", lit(False)
    )
    SavedTable(spark, settings.output_file).append(existing_df)
    labels_df = jobs.classify(spark, settings).fillna(True, ["is_new"])
    return labels_df.select(
        "comment_id", "video_id", "text", "like_count", *LABELS, "raw_output", "is_new"
    )


def retry_failed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each failed row individually with the offline model, on a copy of the saved labels."""
    settings = _build_offline_settings(spark, data_dir)
    SavedTable(spark, settings.output_file).append(
        load(spark, data_dir, "labeled_comments")
    )
    return jobs.retry_failed(spark, settings).select(*_LABELLED_COLUMNS)


def classify_trial_run(
    spark: SparkSession, data_dir: str, row_limit: int = TRIAL_ROWS
) -> DataFrame:
    """Run labelling from a settings file with a row limit, to test a prompt or model cheaply.

    The settings and prompt files are kept next to the output so they can be edited for another run.
    """
    trial_dir = new_folder_path(spark, "trial")
    config = {
        "input_file": table_path(data_dir, "raw_comments"),
        "output_file": f"{trial_dir}/labels",
        "prompt_file": f"{trial_dir}/prompt.txt",
        "model_id": CUE_TERMS_PREFIX + table_path(data_dir, "cue_terms"),
        "chunk_size": TRIAL_PROMPTS_PER_SAVE,
        "row_limit": row_limit,
    }
    files.create_file_atomically(
        spark, config["prompt_file"], tasks.label_each().instructions.encode()
    )
    files.create_file_atomically(
        spark, f"{trial_dir}/settings.json", json.dumps(config, indent=2).encode()
    )
    labels_df = jobs.classify(
        spark, LabelSettings.from_file(spark, f"{trial_dir}/settings.json")
    )
    return labels_df.select("row_no", "comment_id", "video_id", "like_count", *LABELS)


def refresh_saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the saved labels: update like counts, relabel edited comments and flag missing ones."""
    settings = _build_offline_settings(spark, data_dir)
    SavedTable(spark, settings.output_file).append(
        load(spark, data_dir, "labeled_comments")
    )
    refreshed_df = jobs.refresh_labels(spark, settings)
    return refreshed_df.select(
        "row_no",
        "comment_id",
        "video_id",
        "text",
        "like_count",
        *LABELS,
        "raw_output",
        "outcome",
    )


def export_labeling_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all pending comment and video labelling work as self-contained requests for an external model."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("raw_comments", "labeled_comments", "group_replies")
    )
    comment_task = tasks.label_each(
        tasks.build_topic_guide(load_guide(spark, data_dir))
    )
    group_task = tasks.label_group(
        tasks.build_topic_guide(load_guide(spark, data_dir, "group_topic"))
    )
    return export_requests(
        *input_dfs, new_folder_path(spark, "requests"), comment_task, group_task
    )


def classify_comment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each video's top comments as a group, and save one set of labels per video."""
    return jobs.classify_videos(spark, _build_offline_settings(spark, data_dir)).select(
        "video_id", "n_comments", *LABELS
    )


def classify_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each full transcript with the offline model, and save the labels."""
    settings = _build_offline_settings(spark, data_dir, "transcripts")
    return jobs.classify_transcripts(spark, settings).select(
        "video_id", "title", *LABELS
    )


def top_comment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure selection bias in topic and flag shares from labelling only each video's ten most-liked comments."""
    screening_model = StoredReplies(load(spark, data_dir, "screen_replies"))
    clean_df = clean_comments(load(spark, data_dir, "raw_comments"), screening_model)
    return bias.top_comment_bias(
        clean_df, load_offline_model(spark, data_dir), load_guide(spark, data_dir)
    )


def top_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant topics in each video's most-liked comments, starting from the raw comments."""
    return labeling.top_comment_topics(
        load(spark, data_dir, "raw_comments"), load_offline_model(spark, data_dir)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labelling progress per video, including the number of saved comments no longer in the top ten."""
    return progress.label_coverage(
        load(spark, data_dir, "raw_comments"), load(spark, data_dir, "labeled_comments")
    )


def inference_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prompt and character counts for each model stage, for accelerator capacity planning."""
    comments_df = load(spark, data_dir, "raw_comments")
    labels_df = load(spark, data_dir, "labeled_comments")
    return progress.inference_budget(
        comments_df, labels_df, load(spark, data_dir, "transcripts")
    )


def _build_offline_settings(
    spark: SparkSession, data_dir: str, table_name: str = "raw_comments"
) -> LabelSettings:
    model_id = CUE_TERMS_PREFIX + table_path(data_dir, "cue_terms")
    return LabelSettings(
        table_path(data_dir, table_name),
        new_folder_path(spark, "labels"),
        model_id=model_id,
    )


def _load_pending_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_pending_rows(
        top_comments(load(spark, data_dir, "raw_comments")),
        load(spark, data_dir, "labeled_comments"),
    )
