"""Analyse spam by domain, campaign and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, regexp_replace, transform

from commentlens.functions.text import extract_domains, lowercase, may_contain_domain
from commentlens.operators.catalog import attach_metadata
from commentlens.operators.graphs import connected_components
from commentlens.operators.partitioning import (
    lookup_join,
    materialize_if_large,
    with_column_no_pushdown,
)
from commentlens.operators.screening import attach_verdicts
from commentlens.sources.workspace import materialize


def extract_domain_mentions(comments: DataFrame) -> DataFrame:
    """Explode each comment row into one row per distinct ``domain_name``, stripping any leading ``www.``.

    ``least_domain`` is the lexicographically smallest domain in the comment row.
    """
    candidates = comments.withColumn("text", lowercase("text")).filter(
        may_contain_domain("text")
    )
    domains = transform(
        extract_domains("text"), lambda domain: regexp_replace(domain, r"\Awww\.", "")
    )
    return with_column_no_pushdown(
        candidates, "domains", array_distinct(domains)
    ).selectExpr(
        "row_no",
        "comment_id",
        "video_id",
        "explode(domains) AS domain_name",
        "array_min(domains) AS least_domain",
    )


def domain_spam_shares(comments: DataFrame, replies: DataFrame) -> DataFrame:
    """Count distinct comments and videos per domain, and compute the spam rate among its screened comments."""
    counts = (
        attach_verdicts(
            materialize_if_large(extract_domain_mentions(comments)), replies
        )
        .groupBy("domain_name")
        .agg(
            expr("count(DISTINCT comment_id) AS n_comments"),
            expr("count(DISTINCT video_id) AS n_videos"),
            expr(
                "count(DISTINCT comment_id) FILTER (WHERE is_spam IS NOT NULL) AS n_judged"
            ),
            expr("count(DISTINCT comment_id) FILTER (WHERE is_spam) AS n_spam"),
        )
    )
    return counts.selectExpr("*", "try_divide(n_spam, n_judged) AS spam_share")


def linked_domain_groups(comments: DataFrame) -> DataFrame:
    """Group domains into connected components based on their co-occurrence in comments.

    A campaign that rotates domains appears as one large component. Adding an edge from each domain to its row's
    ``least_domain`` yields the same components as adding an edge for every pair of domains in the row.
    """
    mentions = materialize(
        extract_domain_mentions(comments)
        .select("comment_id", "domain_name", "least_domain")
        .distinct()
    )
    components = connected_components(
        mentions.selectExpr("domain_name AS a", "least_domain AS b")
    )
    joined = lookup_join(
        mentions,
        components.toDF("domain_name", "component"),
        "domain_name",
        "comment_id",
    )
    grouped = materialize_if_large(
        joined.selectExpr(
            "comment_id",
            "domain_name",
            "coalesce(component, domain_name) AS group_name",
        )
    )
    group_stats = grouped.groupBy("group_name").agg(
        expr("count(DISTINCT domain_name) AS group_size"),
        expr("count(DISTINCT comment_id) AS group_comments"),
    )
    members = lookup_join(
        grouped.select("domain_name", "group_name").distinct(),
        group_stats,
        "group_name",
        "domain_name",
    )
    return members.select("domain_name", "group_name", "group_size", "group_comments")


def channel_spam_rates(
    comments: DataFrame, replies: DataFrame, videos: DataFrame
) -> DataFrame:
    """Compute each channel's spam rate over distinct screened comments, and find its video with the most spam."""
    per_video = (
        attach_verdicts(comments.filter("video_id IS NOT NULL"), replies, "inner")
        .select("video_id", "comment_id", "is_spam")
        .distinct()
        .groupBy("video_id")
        .agg(expr("count(*) AS judged"), expr("count_if(is_spam) AS spam"))
    )
    return (
        attach_metadata(per_video, videos)
        .groupBy("channel_title")
        .agg(
            expr("count(*) AS n_videos"),
            expr("sum(judged) AS n_judged"),
            expr("sum(spam) AS n_spam"),
            expr("sum(spam) / sum(judged) AS spam_share"),
            expr(
                "min_by(video_id, struct(-spam, video_id)) FILTER (WHERE spam > 0) AS worst_video_id"
            ),
        )
    )
