"""Report collection size, labelling progress and estimated inference cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, inline, length, lit

from commentlens.functions.prompts import SCREEN_PROMPT_CHARS
from commentlens.operators.labeling import COMMENTS_PER_PROMPT
from commentlens.operators.partitioning import lookup_join
from commentlens.operators.screening import filter_min_words
from commentlens.operators.selection import top_comments
from commentlens.sources.tables import union_sources


def collection_counts(comments: DataFrame) -> DataFrame:
    """Return exact counts of rows, distinct comments and distinct videos per source language and overall (``all``)."""
    exploded = comments.withColumn(
        "source_lang", explode(array("source_lang", lit("all")))
    )
    return exploded.groupBy("source_lang").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT comment_id) AS n_comments"),
        expr("count(DISTINCT video_id) AS n_videos"),
    )


def label_coverage(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Per video, count labelled and pending top comments, and saved comments whose labels are stale or all failed."""
    top_status = _top_comments_with_status(comments, labels).select(
        "video_id", "comment_id", "is_done"
    )
    label_status = labels.selectExpr(
        "video_id", "comment_id", "raw_output IS NULL AS is_good"
    )
    per_comment = (
        union_sources([top_status, label_status])
        .groupBy("video_id", "comment_id")
        .agg(
            expr("count(is_done) AS top"),
            expr("count_if(is_done) AS done"),
            expr("any(is_good) AS has_good"),
        )
    )
    return per_comment.groupBy("video_id").agg(
        expr("sum(top) AS n_top"),
        expr("sum(done) AS n_done"),
        expr("sum(top - done) AS n_pending"),
        expr("count(has_good) AS n_saved"),
        expr("count_if(has_good IS NOT NULL AND top = 0) AS n_stale"),
        expr("count_if(NOT has_good) AS n_failed"),
    )


def inference_budget(
    comments: DataFrame, labels: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Estimate the number of texts, prompts and characters sent to each model stage, excluding prompt instructions."""
    sizes = filter_min_words(comments).selectExpr(
        f"least(length(text), {SCREEN_PROMPT_CHARS}) AS size"
    )
    screen_budget = sizes.selectExpr(
        f"array({_stage_metrics_sql('screen', 'count(*)')}) AS stages"
    )
    sizes = transcripts.selectExpr("length(transcript) AS size")
    transcript_budget = sizes.selectExpr(
        f"array({_stage_metrics_sql('transcript', 'count(*)')}) AS stages"
    )
    group_sql = _stage_metrics_sql("group", "count_if(place = 1)")
    classify_sql = _stage_metrics_sql(
        "classify",
        f"ceil(count_if(NOT is_done) / {COMMENTS_PER_PROMPT})",
        where="NOT is_done",
    )
    sizes = _top_comments_with_status(
        comments.withColumn("size", length("text")), labels
    )
    top_comments_budget = sizes.selectExpr(
        f"array({group_sql}, {classify_sql}) AS stages"
    )
    return union_sources(
        [screen_budget, top_comments_budget, transcript_budget]
    ).select(inline("stages"))


def _stage_metrics_sql(stage: str, n_prompts_sql: str, where: str = "true") -> str:
    return f"""struct('{stage}' AS stage, count_if({where}) AS n_texts, {n_prompts_sql} AS n_prompts,
                      coalesce(sum(if({where}, size, 0)), 0) AS n_chars)"""


def _top_comments_with_status(comments: DataFrame, labels: DataFrame) -> DataFrame:
    labeled_ids = labels.selectExpr("comment_id", "true AS is_done").distinct()
    return lookup_join(
        top_comments(comments), labeled_ids, "comment_id", "row_no"
    ).fillna(False, ["is_done"])
