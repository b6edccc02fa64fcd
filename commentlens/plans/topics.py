"""Queries for topic analysis and quality checks on the saved comment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators import agreement, bias, topics, validation, vocabulary
from commentlens.plans.inputs import load_offline_model
from commentlens.sources.dataset import load, load_guide, load_stop_words
from commentlens.sources.word_lists import collect_word_list, union_stop_words


def topic_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's monthly share of the labelled comments."""
    return topics.monthly_trend(_load_latest_labels(spark, data_dir))


def topic_language_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topic shares between Portuguese and English AI-related comments."""
    return topics.language_contrast(_load_latest_labels(spark, data_dir))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for topic pairs that appear in the same comment."""
    return topics.cooccurrence(_load_latest_labels(spark, data_dir))


def keywords_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords for each topic."""
    return topics.keywords_per_topic(_load_latest_labels(spark, data_dir))


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like count statistics for each topic."""
    return topics.engagement(_load_latest_labels(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's centrality in the keyword co-occurrence graph."""
    return topics.keyword_centrality(_load_latest_labels(spark, data_dir))


def channel_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of AI-related comments and its most frequent topic."""
    return topics.channel_summary(
        _load_latest_labels(spark, data_dir), load(spark, data_dir, "videos")
    )


def video_comment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each video's AI label matches the majority label of its comments."""
    return agreement.video_agreement(
        _load_latest_labels(spark, data_dir), load(spark, data_dir, "scored_videos")
    )


def label_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the offline model and the saved labels for each flag and topic."""
    model = load_offline_model(spark, data_dir)
    guide = load_guide(spark, data_dir)
    return agreement.model_agreement(_load_latest_labels(spark, data_dir), model, guide)


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often repeated runs on the same comment produced the same labels."""
    return agreement.run_consistency(load(spark, data_dir, "labeled_comments"))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between video labels and their comments' majority label, per confidence bin."""
    return agreement.confidence_calibration(
        _load_latest_labels(spark, data_dir), load(spark, data_dir, "scored_videos")
    )


def suggest_cue_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new cue terms for the offline model: words strongly associated with a topic in the saved labels."""
    existing_terms = {
        cue.term
        for cue in collect_word_list(load(spark, data_dir, "cue_terms"), "cue term")
    }
    excluded_terms = existing_terms | union_stop_words(load_stop_words(spark, data_dir))
    return vocabulary.suggest_cue_terms(
        _load_latest_labels(spark, data_dir),
        load_guide(spark, data_dir),
        excluded_terms,
    )


def review_sample_by_topic(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 20 random comments per guide topic for manual review of the model's labels."""
    return topics.sample_for_review(
        _load_latest_labels(spark, data_dir), load_guide(spark, data_dir), seed=seed
    )


def topic_guide_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map video-level topics to comment-level topics so results can be compared across the two guides."""
    guides = load_guide(spark, data_dir), load_guide(spark, data_dir, "group_topic")
    return bias.guide_crosswalk(
        _load_latest_labels(spark, data_dir),
        load(spark, data_dir, "group_replies"),
        *guides,
    )


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved labels that violate the prompt's constraints, with their validation errors."""
    validated_df = validation.with_label_problems(
        load(spark, data_dir, "labeled_comments"), load_guide(spark, data_dir)
    )
    return validated_df.filter("size(problems) > 0").select(
        "row_no", "comment_id", "problems", "unknown_topics"
    )


def _load_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.get_latest_labels(load(spark, data_dir, "labeled_comments"))
