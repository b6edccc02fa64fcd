"""Compute chart data and summary metrics for exploratory analysis of classified videos."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from commentlens.functions.html import video_url
from commentlens.operators import frequencies, statistics
from commentlens.operators.selection import sample_rows
from commentlens.sources.tables import replace_tables, union_sources

CONFIDENCE_SCORES = ("conf_total", "conf_rationale", "conf_classification")

# Maps each summary section to (chart table, item expression, metric column).
_SUMMARY_METRICS = {
    "rows": ("row_count", "'total'", "n_rows"),
    "ai_share": ("ai_share", "string(is_ai_related)", "pct"),
    "topic": ("top_topics", "topic", "n_mentions"),
    "keyword": ("top_keywords", "keyword", "n_mentions"),
    "mean": ("confidence_summary", "measure", "mean_value"),
    "month": ("monthly_share", "year_month", "pct_true"),
}


def explore(
    videos_df: DataFrame, output_dir: str, seed: int = 0
) -> dict[str, DataFrame]:
    """Save one table per chart under ``output_dir``, and return the tables keyed by name."""
    charts = {
        "confidence_summary": statistics.describe_numeric(videos_df, CONFIDENCE_SCORES),
        "confidence_correlation": statistics.correlation_matrix(
            videos_df, CONFIDENCE_SCORES
        ),
        "row_count": frequencies.row_counts(videos_df),
        "ai_share": frequencies.label_share(videos_df, "is_ai_related"),
        "top_topics": frequencies.top_topics(videos_df),
        "top_keywords": frequencies.top_keywords(videos_df),
        "monthly_share": frequencies.monthly_share(videos_df),
        "sample": sample_ai_videos(videos_df, seed=seed),
    }
    saved_tables = replace_tables(charts, output_dir)
    axes = statistics.compute_chart_axes(saved_tables["confidence_summary"])
    distributions = {
        "confidence_histogram": statistics.histogram(
            videos_df, CONFIDENCE_SCORES, axes
        ),
        "confidence_density": statistics.density_curve(
            videos_df, CONFIDENCE_SCORES, axes
        ),
    }
    return saved_tables | replace_tables(distributions, output_dir)


def summarize_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the key metrics from the ``explore`` tables as rows of ``section``, ``item`` and ``figure``."""
    return union_sources(
        charts[chart].selectExpr(
            f"'{section}' AS section",
            f"{item_expr} AS item",
            f"double({metric_col}) AS figure",
        )
        for section, (chart, item_expr, metric_col) in _SUMMARY_METRICS.items()
    )


def sample_ai_videos(videos_df: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Return a random sample of AI-related videos with their URLs for manual review."""
    ai_videos_df = videos_df.filter("is_ai_related").select(
        video_url("video_id").alias("url"),
        "title",
        "summary",
        "topics",
        "conf_classification",
    )
    return sample_rows(ai_videos_df, n, seed)
