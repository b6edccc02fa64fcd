"""Train classifiers on a small LLM-labelled sample and use them to predict labels for the full dataset.

Each ``fit_*`` function excludes the ids matched by ``is_held_out``, so their labels can be used for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, rlike, when

from commentlens.functions.literals import sql_array
from commentlens.functions.text import has_content, null_to_empty
from commentlens.functions.verdicts import UNKNOWN_LANGUAGE
from commentlens.learning.text_classifier import (
    TextClassifier,
    naive_bayes,
    sparse_regression,
)
from commentlens.models.tasks import MAX_TOPICS
from commentlens.operators.agreement import aggregate_video_labels
from commentlens.operators.partitioning import (
    lookup_join,
    repartition_if_needed,
    with_column_no_pushdown,
)
from commentlens.operators.screening import attach_verdicts
from commentlens.operators.selection import dedup_keep_first
from commentlens.operators.topics import get_latest_labels

# The probability mass is split across a comment's topics, so the threshold is well below one third.
MIN_TOPIC_PROBABILITY = 0.15
_NO_TOPIC = "(no topic)"
_SORT_BY_PROBABILITY_SQL = "sort_array(transform(map_entries(chances), entry -> struct(-entry.value, entry))).entry"


@dataclass(frozen=True)
class LearnedDetector:
    """A ``LanguageDetector`` backed by a classifier trained on language codes."""

    classifier: TextClassifier

    def detect(self, df: DataFrame) -> DataFrame:
        language = when(
            has_content("text"), expr(f"get({_SORT_BY_PROBABILITY_SQL}, 0).key")
        )
        return with_column_no_pushdown(
            self.classifier.with_chances(df), "detected_language", language
        ).drop("chances")


def is_held_out(id_column: str) -> Column:
    """Match ids that end in a digit, giving a holdout split that is deterministic across tables and runs."""
    return rlike(id_column, lit(r"[0-9]\z"))


def fit_ai_classifier(labels: DataFrame) -> TextClassifier:
    """Train an ``is_ai_related`` classifier on each comment's latest label."""
    labeled = get_latest_labels(labels.filter(~is_held_out("comment_id"))).filter(
        "is_ai_related IS NOT NULL"
    )
    return TextClassifier.fit(
        _build_training_examples(labeled, "is_ai_related"), sparse_regression()
    )


def fit_spam_filter(comments: DataFrame, replies: DataFrame) -> TextClassifier:
    """Train a spam classifier on the rows that have a verdict from the screening model."""
    labeled = attach_verdicts(
        comments.filter(~is_held_out("comment_id")), replies, "inner"
    ).filter("is_answered")
    return TextClassifier.fit(
        repartition_if_needed(_build_training_examples(labeled, "is_spam")),
        naive_bayes(),
    )


def fit_language_detector(labels: DataFrame) -> LearnedDetector:
    """Train a language detector on the language codes that screening assigned to the labelled comments."""
    latest = dedup_keep_first(
        labels.filter(~is_held_out("comment_id")), "comment_id", [desc("row_no")]
    )
    labeled = latest.filter(f"detected_lang <> '{UNKNOWN_LANGUAGE}'")
    return LearnedDetector(
        TextClassifier.fit(
            _build_training_examples(labeled, "detected_lang"), naive_bayes()
        )
    )


def fit_topic_classifier(
    labels: DataFrame, allowed_topics: Sequence[str]
) -> TextClassifier:
    """Train one multinomial model for all topics.

    A comment's sample weight is split evenly across its topics, or assigned to ``_NO_TOPIC`` if it has none.
    """
    examples = (
        get_latest_labels(labels.filter(~is_held_out("comment_id")))
        .filter("topics IS NOT NULL")
        .selectExpr(
            "text", f"array_intersect({sql_array(allowed_topics)}, topics) AS topics"
        )
        .selectExpr(
            "text",
            "explode_outer(topics) AS label",
            "1 / greatest(size(topics), 1) AS weight",
        )
    )
    return TextClassifier.fit(
        examples.fillna(_NO_TOPIC, ["label"]), sparse_regression()
    )


def fit_transcript_classifier(
    transcripts: DataFrame, scored_videos: DataFrame
) -> TextClassifier:
    """Train a classifier for a video's AI label, with each distinct full transcript as one example."""
    texts = _distinct_texts(transcripts.filter(~is_held_out("video_id")))
    labeled = lookup_join(
        texts, aggregate_video_labels(scored_videos), "video_id", "text", "inner"
    )
    return TextClassifier.fit(
        _build_training_examples(labeled, "video_is_ai"), sparse_regression()
    )


def predict_flag(
    df: DataFrame, classifier: TextClassifier, prediction_column: str
) -> DataFrame:
    """Add the positive-class probability as ``score`` and the boolean prediction as ``prediction_column``."""
    scored = (
        classifier.with_chances(df)
        .withColumn("score", _positive_class_probability())
        .drop("chances")
    )
    return scored.selectExpr("*", f"score >= 0.5D AS {prediction_column}")


def predict_videos(transcripts: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Return ``score`` and ``predicted_ai`` for each video, based on its highest-scoring transcript."""
    scored = classifier.with_chances(_distinct_texts(transcripts))
    max_scores = scored.groupBy("video_id").agg(
        F.max(_positive_class_probability()).alias("score")
    )
    return max_scores.selectExpr("*", "score >= 0.5D AS predicted_ai")


def predict_topics(df: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add ``predicted_topics``: up to three topics, in descending order of probability."""
    candidates_sql = f"filter({_SORT_BY_PROBABILITY_SQL}, entry -> entry.value >= {MIN_TOPIC_PROBABILITY}D AND entry.key <> '{_NO_TOPIC}')"
    topics = expr(f"slice({candidates_sql}.key, 1, {MAX_TOPICS})")
    return (
        classifier.with_chances(df)
        .withColumn("predicted_topics", topics)
        .drop("chances")
    )


def _build_training_examples(df: DataFrame, label_column: str) -> DataFrame:
    return df.selectExpr("text", f"string({label_column}) AS label", "1D AS weight")


def _distinct_texts(transcripts: DataFrame) -> DataFrame:
    return transcripts.select(
        "video_id", null_to_empty("transcript").alias("text")
    ).distinct()


def _positive_class_probability() -> Column:
    return expr("coalesce(try_element_at(chances, 'true'), 0D)")
