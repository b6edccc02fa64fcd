"""Export pending labelling work as self-contained requests for an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from commentlens.functions.prompts import build_batch_prompt
from commentlens.models import tasks
from commentlens.models.base import Task
from commentlens.operators.answers import read_object_replies
from commentlens.operators.labeling import group_top_comments, build_numbered_prompts
from commentlens.operators.ordering import with_global_row_number
from commentlens.operators.selection import filter_pending_rows, top_comments
from commentlens.sources.tables import SavedTable
from commentlens.sources.workspace import materialize


def export_requests(
    comments: DataFrame,
    labels: DataFrame,
    group_replies: DataFrame,
    output_path: str,
    comment_task: Task | None = None,
    group_task: Task | None = None,
) -> DataFrame:
    """Write a table of requests to ``output_path``, partitioned by ``task``, and return it.

    ``comments`` requests contain five unlabelled top comments. ``group`` requests contain the top comments of a
    video with no parseable reply. Each request includes the ids needed to match its reply. The tasks default to those
    used by the labelling jobs; use ``LabelSettings(prompt_file=...).task`` to build one with custom instructions.
    """
    selected_comments = materialize(
        top_comments(
            comments.select("row_no", "video_id", "comment_id", "text", "like_count")
        )
    )
    comment_prompts = build_numbered_prompts(
        filter_pending_rows(selected_comments, labels), ["video_id", "place"]
    ).selectExpr("*", "batch_no AS request_no", "string(NULL) AS video_id")
    answered_videos = (
        read_object_replies(group_replies)
        .filter("parse_status = 'ok'")
        .select("video_id")
        .distinct()
    )
    pending_groups = group_top_comments(selected_comments.drop("place")).join(
        answered_videos, "video_id", "left_anti"
    )
    group_prompts = with_global_row_number(
        pending_groups, ["video_id"], "request_no"
    ).withColumn("user_message", build_batch_prompt("texts"))
    requests = _build_requests(
        comment_prompts, "comments", comment_task or tasks.label_each()
    ).union(_build_requests(group_prompts, "group", group_task or tasks.label_group()))
    return SavedTable(comments.sparkSession, output_path).replace(
        requests, partition_by="task"
    )


def _build_requests(prompts: DataFrame, task_name: str, task: Task) -> DataFrame:
    return prompts.select(
        lit(task_name).alias("task"),
        "request_no",
        "video_id",
        "comment_ids",
        lit(task.instructions).alias("system_message"),
        "user_message",
        lit(0.0).alias("temperature"),
        lit(task.max_tokens).alias("max_tokens"),
    )
