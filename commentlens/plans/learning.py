"""Queries that train lightweight models on saved labels and apply them to the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.learning import classifiers, themes
from commentlens.plans.inputs import load_normalized_comments
from commentlens.sources.dataset import load, load_guide


def learn_ai_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for the AI-related flag on the labelled comments, and score every comment."""
    classifier = classifiers.fit_ai_classifier(
        load(spark, data_dir, "labeled_comments")
    )
    return classifiers.predict_flag(
        _load_comment_texts(spark, data_dir), classifier, "predicted_ai"
    ).drop("text")


def learn_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for the guide's topics on the labelled comments, and predict up to three per comment."""
    labels_df = load(spark, data_dir, "labeled_comments")
    guide = load_guide(spark, data_dir)
    classifier = classifiers.fit_topic_classifier(labels_df, guide)
    return classifiers.predict_topics(
        _load_comment_texts(spark, data_dir), classifier
    ).drop("text")


def learn_spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam filter on the screening verdicts, and score every comment, including unscreened ones."""
    comments_df = _load_comment_texts(spark, data_dir)
    classifier = classifiers.fit_spam_filter(
        comments_df, load(spark, data_dir, "screen_replies")
    )
    return classifiers.predict_flag(comments_df, classifier, "predicted_spam").drop(
        "text"
    )


def learn_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the saved language codes, and apply it to every comment."""
    detector = classifiers.fit_language_detector(
        load(spark, data_dir, "labeled_comments")
    )
    predictions_df = detector.detect(_load_comment_texts(spark, data_dir))
    return predictions_df.selectExpr(
        "row_no", "comment_id", "detected_language AS predicted_lang"
    )


def learn_transcript_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for AI-related transcripts on the scored videos, and score every video with a transcript."""
    transcripts_df = load(spark, data_dir, "transcripts")
    classifier = classifiers.fit_transcript_classifier(
        transcripts_df, load(spark, data_dir, "scored_videos")
    )
    return classifiers.predict_videos(transcripts_df, classifier)


def discover_discussion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in the videos' comments for each language, without using a topic guide."""
    return themes.discover_themes(load_normalized_comments(spark, data_dir))


def _load_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_comments").select("row_no", "comment_id", "text")
