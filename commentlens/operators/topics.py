"""Topic analytics for labelled comments: monthly trends, language comparison, channel summaries and co-occurrence.

All functions other than ``get_latest_labels`` take its output as input. Topics are compared exactly and keywords are
lowercased first; duplicates within a comment's array are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    count,
    desc,
    explode,
    lag,
    lit,
    sort_array,
    struct,
)

from commentlens.functions.lists import distinct_entries, distinct_lowercase
from commentlens.functions.literals import sql_in
from commentlens.functions.times import utc_month_start, year_month
from commentlens.operators.catalog import attach_metadata
from commentlens.operators.graphs import weighted_pagerank
from commentlens.operators.partitioning import (
    lookup_join,
    materialize_if_large,
    with_column_no_pushdown,
)
from commentlens.operators.selection import (
    dedup_keep_first,
    sample_per_group,
    top_k_per_group,
)
from commentlens.operators.statistics import quantiles

_ENTRIES_PER_BLOCK = 64


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest successfully labelled row for each comment."""
    return dedup_keep_first(
        labels.filter("raw_output IS NULL"), "comment_id", [desc("row_no")]
    )


def monthly_trend(comments: DataFrame) -> DataFrame:
    """Compute each topic's share of comments per month, along with its share in the previous calendar month."""
    with_month = with_column_no_pushdown(
        comments, "month", utc_month_start("published_at")
    ).filter("month IS NOT NULL")
    counts = materialize_if_large(
        with_month.select("month", _explode_topics_with_total())
        .groupBy("month", "topic")
        .count()
    )
    totals = counts.filter("topic IS NULL")
    # Safe to broadcast: there is at most one row per month, and years are limited to four digits.
    current_totals = broadcast(totals.selectExpr("month", "count AS total"))
    previous_totals = broadcast(
        totals.selectExpr("add_months(month, 1) AS month", "count AS previous_total")
    )
    previous_row = lag(struct("month", "count")).over(
        Window.partitionBy("topic").orderBy("month")
    )
    return (
        counts.filter("topic IS NOT NULL")
        .withColumn("before", previous_row)
        .join(current_totals, "month")
        .join(previous_totals, "month", "left")
        .select(
            year_month("month").alias("year_month"),
            "topic",
            F.expr("count AS n_comments"),
            F.expr("count / total AS topic_share"),
            F.expr(
                "if(before.month = add_months(month, -1), before.count, 0) / previous_total AS previous_share"
            ),
        )
    )


def language_contrast(comments: DataFrame) -> DataFrame:
    """Compare each topic's share of Portuguese and English AI-related comments using a two-proportion z-score."""
    counts = materialize_if_large(
        comments.filter("is_ai_related AND detected_lang IN ('pt', 'en')")
        .select("detected_lang", _explode_topics_with_total())
        .groupBy("topic")
        .agg(
            F.expr("count_if(detected_lang = 'pt') AS n_pt"),
            F.expr("count_if(detected_lang = 'en') AS n_en"),
        )
    )
    return (
        counts.filter("topic IS NOT NULL")
        .withColumn(
            "total",
            counts.filter("topic IS NULL").select(struct("n_pt", "n_en")).scalar(),
        )
        .selectExpr(
            "*",
            "try_divide(n_pt, total.n_pt) AS share_pt",
            "try_divide(n_en, total.n_en) AS share_en",
            "(n_pt + n_en) / (total.n_pt + total.n_en) AS pooled",
            "try_divide(1, total.n_pt) + try_divide(1, total.n_en) AS inverse_sizes",
        )
        .selectExpr(
            "*",
            "try_divide(share_pt - share_en, sqrt(pooled * (1 - pooled) * inverse_sizes)) AS z_score",
        )
        .drop("total", "pooled", "inverse_sizes")
    )


def cooccurrence(comments: DataFrame) -> DataFrame:
    """Count co-occurring topic pairs and compute ``lift``, the observed count over that expected under independence."""
    list_counts = materialize_if_large(
        _count_lists(comments, distinct_entries("topics"))
    )
    topic_counts = materialize_if_large(
        list_counts.select(explode("entries").alias("topic"), "count")
        .groupBy("topic")
        .sum("count")
    )
    return (
        _count_pairs(list_counts)
        .toDF("topic_a", "topic_b", "n_both")
        .transform(
            lookup_join, topic_counts.toDF("topic_a", "n_a"), "topic_a", "topic_b"
        )
        .transform(
            lookup_join, topic_counts.toDF("topic_b", "n_b"), "topic_b", "topic_a"
        )
        .withColumn(
            "lift",
            F.expr("n_both / n_a / n_b") * list_counts.select(F.sum("count")).scalar(),
        )
        .select("topic_a", "topic_b", "n_both", "n_a", "n_b", "lift")
    )


def keyword_centrality(comments: DataFrame) -> DataFrame:
    """Compute PageRank on the keyword co-occurrence graph, with edges weighted by the number of shared comments."""
    edges = _count_pairs(_count_lists(comments, distinct_lowercase("keywords")))
    return weighted_pagerank(edges).toDF(
        "keyword", "n_neighbors", "strength", "centrality"
    )


def keywords_per_topic(comments: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` keywords for each topic by comment count."""
    counts = (
        comments.select(
            _explode_topics(), distinct_lowercase("keywords").alias("keywords")
        )
        .select("topic", explode("keywords").alias("keyword"))
        .groupBy("topic", "keyword")
        .agg(count("*").alias("n_comments"))
    )
    ranked = top_k_per_group(counts, "topic", [desc("n_comments"), "keyword"], n)
    return ranked.select("topic", "place", "keyword", "n_comments")


def engagement(comments: DataFrame) -> DataFrame:
    """Compute like statistics per topic. Comments with null or negative likes count only towards ``n_comments``."""
    topic_likes = materialize_if_large(
        comments.select(
            _explode_topics(), F.expr("if(like_count >= 0, like_count, NULL) AS likes")
        )
    )
    totals = topic_likes.groupBy("topic").agg(
        F.expr("count(*) AS n_comments"),
        F.expr("count(likes) AS n_rated"),
        F.expr("coalesce(sum(likes), 0) AS total_likes"),
        F.expr("avg(likes) AS mean_likes"),
    )
    return totals.join(
        quantiles(
            topic_likes, "topic", "likes", {"median_likes": 0.5, "p90_likes": 0.9}
        ),
        "topic",
        "left",
    )


def channel_summary(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each channel's AI label shares and top topic. Unknown channels are grouped under a null title."""
    count_exprs = {
        "n_comments": "count(*)",
        "n_ai": "count_if(is_ai_related)",
        "n_ai_known": "count(is_ai_related)",
        "n_generated": "count_if(is_ai_generated_content)",
        "n_generated_known": "count(is_ai_generated_content)",
    }
    per_video = (
        comments.select("*", _explode_topics_with_total())
        .groupBy("video_id", "topic")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    per_topic = (
        attach_metadata(per_video, videos)
        .groupBy("channel_title", "topic")
        .agg(
            F.expr("count(*) AS n_videos"),
            *(F.expr(f"sum({name}) AS {name}") for name in count_exprs),
        )
    )
    totals_filter = "FILTER (WHERE topic IS NULL)"
    return per_topic.groupBy("channel_title").agg(
        F.expr(f"max(n_videos) {totals_filter} AS n_videos"),
        F.expr(f"max(n_comments) {totals_filter} AS n_comments"),
        F.expr(f"max(try_divide(n_ai, n_ai_known)) {totals_filter} AS ai_share"),
        F.expr(
            f"max(try_divide(n_generated, n_generated_known)) {totals_filter} AS generated_share"
        ),
        F.expr(
            "min_by(topic, struct(-n_comments, topic)) FILTER (WHERE topic IS NOT NULL) AS top_topic"
        ),
    )


def sample_for_review(
    comments: DataFrame, allowed_topics: Sequence[str], n: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``n`` comments per allowed topic, with each topic's ``stratum_size``."""
    strata = materialize_if_large(
        comments.select(_explode_topics(), "comment_id", "text").filter(
            sql_in("topic", allowed_topics)
        )
    )
    sizes = strata.groupBy("topic").agg(count("*").alias("stratum_size"))
    return sample_per_group(strata, "topic", "comment_id", n, seed).join(
        broadcast(sizes), "topic"
    )


def _explode_topics() -> Column:
    return explode(distinct_entries("topics")).alias("topic")


def _explode_topics_with_total() -> Column:
    """Like ``_explode_topics``, but add a null topic per comment so the same aggregation also yields the total."""
    return explode(
        array_append(distinct_entries("topics"), lit(None).cast("string"))
    ).alias("topic")


def _count_lists(comments: DataFrame, entries: Column) -> DataFrame:
    return comments.groupBy(sort_array(entries).alias("entries")).count()


def _count_pairs(list_counts: DataFrame) -> DataFrame:
    """Count the comments in which each pair of entries co-occurs.

    Pairs are generated within each array, which avoids a self-join on comments. Identical arrays are pre-aggregated,
    so duplicates add no work. Very long arrays are split into blocks and repartitioned to limit skew.
    """
    return (
        list_counts.selectExpr(
            "*", f"explode(sequence(0, size(entries), {_ENTRIES_PER_BLOCK})) AS start"
        )
        .repartition("entries", "start")
        .selectExpr(
            "*",
            f"posexplode(slice(entries, start + 1, {_ENTRIES_PER_BLOCK})) AS (index, a)",
        )
        .selectExpr(
            "a",
            "explode(slice(entries, start + index + 2, size(entries))) AS b",
            "count",
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("weight"))
    )
