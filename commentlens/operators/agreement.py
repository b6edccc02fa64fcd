"""Measure label agreement across runs, across models, and between videos and their comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    expr,
    lit,
    md5,
    sort_array,
    struct,
)

from commentlens.functions.lists import distinct_entries, distinct_lowercase
from commentlens.functions.literals import sql_string
from commentlens.models.base import Model
from commentlens.operators.answers import FLAG_LABELS
from commentlens.operators.labeling import classify_comments


def model_agreement(
    comments: DataFrame, model: Model, guide: Sequence[str]
) -> DataFrame:
    """Relabel ``comments`` with ``model`` and compare against the saved labels, per flag and ``guide`` topic.

    The saved labels are the ground truth for precision and recall; ``kappa`` is Cohen's kappa. A comment whose saved
    value is null is excluded from that label's metrics.
    """
    saved = comments.select(
        "row_no", "text", struct("topics", *FLAG_LABELS).alias("saved")
    )
    confusion_exprs = [
        _confusion_counts_sql("flag", flag, f"saved.{flag}", flag)
        for flag in FLAG_LABELS
    ]
    for topic in guide:
        saved_expr, new_expr = (
            f"array_position({column}, {sql_string(topic)}) > 0"
            for column in ("saved.topics", "topics")
        )
        confusion_exprs.append(
            _confusion_counts_sql("topic", topic, saved_expr, new_expr)
        )
    return (
        classify_comments(saved, model)
        .selectExpr(f"inline(array({', '.join(confusion_exprs)}))")
        .selectExpr(
            "*",
            "try_divide(n_both, n_both + n_new_only) AS new_precision",
            "try_divide(n_both, n_both + n_saved_only) AS new_recall",
            """try_divide(2 * (double(n_both) * n_neither - double(n_saved_only) * n_new_only),
                          double(n_both + n_saved_only) * (n_saved_only + n_neither)
                          + double(n_both + n_new_only) * (n_new_only + n_neither)) AS kappa""",
        )
    )


def _confusion_counts_sql(kind: str, name: str, saved_expr: str, new_expr: str) -> str:
    return f"""struct('{kind}' AS kind, {sql_string(name)} AS label_name,
                      count_if({saved_expr} AND {new_expr}) AS n_both,
                      count_if({saved_expr} AND NOT {new_expr}) AS n_saved_only,
                      count_if(NOT {saved_expr} AND {new_expr}) AS n_new_only,
                      count_if(NOT {saved_expr} AND NOT {new_expr}) AS n_neither)"""


def run_consistency(labels: DataFrame) -> DataFrame:
    """Compute, per label, how often a comment relabelled with unchanged text got the same value in every run.

    Arrays are compared as sets, and keywords case-insensitively. Use this as the noise baseline for
    ``model_agreement``.
    """
    normalized_labels = {
        "keywords": sort_array(distinct_lowercase("keywords")),
        "topics": sort_array(distinct_entries("topics")),
        **{flag: coalesce(flag, lit(False)) for flag in FLAG_LABELS},
    }
    relabelled = (
        labels.filter("raw_output IS NULL")
        .groupBy("comment_id", md5("text"))
        .agg(
            count("*").alias("n_runs"),
            *(
                (F.min(v) == F.max(v)).alias(name)
                for name, v in normalized_labels.items()
            ),
        )
        .filter("n_runs > 1")
    )
    count_exprs = (
        f"struct('{name}' AS label_name, count(*) AS n_comments, count_if({name}) AS n_same)"
        for name in normalized_labels
    )
    counts = relabelled.selectExpr(f"inline(array({', '.join(count_exprs)}))")
    return counts.selectExpr("*", "try_divide(n_same, n_comments) AS same_share")


def confidence_calibration(
    comments: DataFrame, scored_videos: DataFrame, n_bins: int = 20
) -> DataFrame:
    """Compute, per ``conf_classification`` bin, how often a video's label matches the majority of its ``comments``.

    If agreement does not increase with confidence, the score is not useful for selecting videos to review.
    """
    valid_scores = scored_videos.filter(
        "is_ai_related IS NOT NULL AND conf_classification BETWEEN 0 AND 1"
    )
    confidence_bin = expr(
        f"least(int(conf_classification * {n_bins:d}), {n_bins - 1:d}) / {n_bins:d} AS lower_edge"
    )
    return (
        valid_scores.groupBy("video_id", confidence_bin, "is_ai_related")
        .count()
        .join(_count_comments_by_video(comments), "video_id")
        .groupBy("lower_edge")
        .agg(
            expr("sum(count) AS n_judgements"),
            expr(
                "sum(if(is_ai_related = audience_is_ai, count, 0)) / sum(count) AS agreement_share"
            ),
        )
    )


def video_agreement(comments: DataFrame, scored_videos: DataFrame) -> DataFrame:
    """Flag whether each video's AI label matches the majority label of its ``comments``."""
    joined = aggregate_video_labels(scored_videos).join(
        _count_comments_by_video(comments), "video_id"
    )
    return joined.selectExpr("*", "video_is_ai = audience_is_ai AS agrees")


def aggregate_video_labels(scored_videos: DataFrame) -> DataFrame:
    """Return one row per labelled video, with ``video_is_ai`` true if any of its rows is AI-related."""
    labelled = scored_videos.filter("is_ai_related IS NOT NULL")
    return labelled.groupBy("video_id").agg(
        bool_or("is_ai_related").alias("video_is_ai")
    )


def _count_comments_by_video(comments: DataFrame) -> DataFrame:
    return (
        comments.filter("is_ai_related IS NOT NULL")
        .groupBy("video_id")
        .agg(
            expr("count(*) AS n_comments"),
            expr("count_if(is_ai_related) AS n_ai_comments"),
        )
        .selectExpr("*", "2 * n_ai_comments > n_comments AS audience_is_ai")
    )
