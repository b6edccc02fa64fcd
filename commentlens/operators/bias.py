"""Measure the bias from labelling only top comments and from using two topic guides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    isnull,
    row_number,
    when,
)

from commentlens.functions.literals import sql_array, sql_string
from commentlens.models.base import Model
from commentlens.operators.answers import FLAG_LABELS, read_object_replies
from commentlens.operators.labeling import classify_comments
from commentlens.operators.partitioning import lookup_join, materialize_if_large
from commentlens.operators.selection import top_comments
from commentlens.sources.workspace import materialize


def top_comment_bias(
    clean_comments: DataFrame, model: Model, guide: Sequence[str]
) -> DataFrame:
    """Compare, per language, each label's share of all clean video comments and of each video's most-liked ones.

    Each comment is labelled once, and its text is dropped before ranking.
    """
    comments = clean_comments.filter("video_id IS NOT NULL").select(
        "row_no", "source_lang", "video_id", "like_count", "text"
    )
    labelled = materialize(
        classify_comments(comments, model).drop("text", "keywords", "raw_output")
    )
    combined = labelled.selectExpr("*", "false AS is_top").unionByName(
        top_comments(labelled).drop("place").selectExpr("*", "true AS is_top")
    )
    conditions = [("flag", flag, flag) for flag in FLAG_LABELS]
    conditions += [
        ("topic", topic, f"array_contains(topics, {sql_string(topic)})")
        for topic in guide
    ]
    counts_sql = ", ".join(
        f"""('{kind}' AS kind, {sql_string(name)} AS label_name, count_if(NOT is_top) AS n_all,
             count_if(is_top) AS n_top, count_if(NOT is_top AND {predicate}) AS n_all_with,
             count_if(is_top AND {predicate}) AS n_top_with)"""
        for kind, name, predicate in conditions
    )
    return (
        combined.groupBy("source_lang")
        .agg(expr(f"array({counts_sql}) AS labels"))
        .select("source_lang", inline("labels"))
        .selectExpr(
            "*",
            "try_divide(n_all_with, n_all) AS all_share",
            "try_divide(n_top_with, n_top) AS top_share",
        )
        .selectExpr("*", "try_divide(top_share, all_share) AS share_ratio")
    )


def guide_crosswalk(
    comments: DataFrame,
    group_replies: DataFrame,
    guide: Sequence[str],
    group_guide: Sequence[str],
) -> DataFrame:
    """Compute the distribution of comment topics (from ``get_latest_labels``) for each video topic.

    A video's topics come from its latest successfully parsed reply. During aggregation, a null topic on either side
    is a rollup key for all comments, so totals are computed in the same pass.
    """
    videos = materialize_if_large(
        read_object_replies(group_replies)
        .filter("parse_status = 'ok'")
        .groupBy("video_id")
        .agg(
            expr(
                f"array_intersect({sql_array(group_guide)}, max_by(topics, reply_id)) AS group_topics"
            )
        )
    )
    topics_sql = f"array_intersect({sql_array(guide)}, coalesce(topics, array()))"
    counts = (
        lookup_join(
            materialize_if_large(comments.select("row_no", "video_id", "topics")),
            videos,
            "video_id",
            "row_no",
            "inner",
        )
        .withColumn(
            "group_topic", expr("explode(array_append(group_topics, string(NULL)))")
        )
        .withColumn("topic", expr(f"explode(array_append({topics_sql}, string(NULL)))"))
        .groupBy("group_topic", "topic")
        .agg(
            count("*").alias("n_comments"), count_distinct("video_id").alias("n_videos")
        )
    )
    group_window = Window.partitionBy("group_topic")
    group_total = F.max(when(isnull("topic"), col("n_comments"))).over(group_window)
    overall_share = F.max(when(isnull("group_topic"), col("topic_share"))).over(
        Window.partitionBy("topic")
    )
    return (
        counts.withColumn("topic_share", col("n_comments") / group_total)
        .withColumn("lift", col("topic_share") / overall_share)
        .dropna(subset=["group_topic", "topic"])
        .withColumn(
            "is_best",
            row_number().over(group_window.orderBy(desc("n_comments"), "topic")) == 1,
        )
    )
