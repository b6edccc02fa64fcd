"""Exploratory queries over the ``scored_videos`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.jobs import explore
from commentlens.jobs.explore import CONFIDENCE_SCORES
from commentlens.operators import frequencies, sketches, statistics
from commentlens.sources.dataset import load
from commentlens.sources.workspace import new_folder_path


def explore_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for each chart of the scored videos and return the summary metrics."""
    charts = explore.explore(
        load(spark, data_dir, "scored_videos"), new_folder_path(spark, "charts")
    )
    return explore.summarize_charts(charts)


def ai_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of scored videos that are and are not AI-related."""
    return frequencies.label_share(
        load(spark, data_dir, "scored_videos"), "is_ai_related"
    )


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 topics that the model assigned most often."""
    return frequencies.top_topics(load(spark, data_dir, "scored_videos"))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 keywords that the model extracted most often, ignoring case."""
    return frequencies.top_keywords(load(spark, data_dir, "scored_videos"))


def monthly_ai_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of AI-related videos by publication month."""
    return frequencies.monthly_share(load(spark, data_dir, "scored_videos"))


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the three confidence scores."""
    return statistics.describe_numeric(
        load(spark, data_dir, "scored_videos"), CONFIDENCE_SCORES
    )


def confidence_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the confidence scores."""
    return statistics.correlation_matrix(
        load(spark, data_dir, "scored_videos"), CONFIDENCE_SCORES
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each confidence score, with the number of bins chosen from the data."""
    return statistics.histogram(
        load(spark, data_dir, "scored_videos"), CONFIDENCE_SCORES
    )


def confidence_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each confidence score, plus a version scaled to overlay its histogram."""
    return statistics.density_curve(
        load(spark, data_dir, "scored_videos"), CONFIDENCE_SCORES
    )


def approx_confidence_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the confidence scores in a single pass with bounded memory."""
    scores = statistics.nullify_non_finite(
        load(spark, data_dir, "scored_videos"), CONFIDENCE_SCORES
    )
    return sketches.approx_percentiles(scores, CONFIDENCE_SCORES, [25, 50, 75])


def sample_ai_videos(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a random sample of ten AI-related videos with their URLs."""
    return explore.sample_ai_videos(load(spark, data_dir, "scored_videos"), seed=seed)
