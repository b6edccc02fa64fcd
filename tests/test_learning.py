"""Test model accuracy on held-out labels and check that those labels do not leak into training."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc, lit, when

from commentlens.learning import classifiers, lda, themes
from commentlens.learning.text_classifier import TextClassifier, naive_bayes
from commentlens.operators.language import filter_by_source_language
from commentlens.plans import learning
from commentlens.plans.common_sql import LATEST_LABELS, verdicts_sql
from commentlens.plans.inputs import load_normalized_comments
from commentlens.sources.dataset import load, load_guide
from commentlens.sources.workspace import materialize
from tests.helpers import (
    collect_column,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def held_out(predictions, data_dir, truth_sql, prediction_col, key="comment_id"):
    """Return (prediction, ground truth) pairs for the held-out IDs that have a label."""
    truth = {
        row[key]: row["truth"]
        for row in run_duckdb_query(data_dir, truth_sql)
        if row[key][-1].isdigit()
    }
    return [
        (row[prediction_col], truth[row[key]])
        for row in predictions
        if truth.get(row[key]) is not None
    ]


def accuracy(pairs):
    return sum(predicted == truth for predicted, truth in pairs) / len(pairs)


def f1(pairs):
    return (
        2
        * sum(predicted and truth for predicted, truth in pairs)
        / sum(map(sum, pairs))
    )


def predictions_by_text(predictions, data_dir, column):
    """Map each text to its prediction, asserting one prediction per input row and that identical texts agree."""
    texts = {
        row["row_no"]: row["text"] or ""
        for row in read_table_rows(data_dir, "raw_comments")
    }
    assert sorted(row["row_no"] for row in predictions) == sorted(texts)
    by_text = {texts[row["row_no"]]: row[column] for row in predictions}
    assert all(by_text[texts[row["row_no"]]] == row[column] for row in predictions)
    return by_text


def test_ai_classifier(spark, sample_dir):
    predictions = collect_rows(learning.learn_ai_classifier(spark, sample_dir))
    assert all(
        0 <= score <= 1
        for score in predictions_by_text(predictions, sample_dir, "score").values()
    )
    assert all(row["predicted_ai"] == (row["score"] >= 0.5) for row in predictions)
    truth_sql = f"SELECT comment_id, is_ai_related AS truth FROM {LATEST_LABELS}"
    assert accuracy(held_out(predictions, sample_dir, truth_sql, "predicted_ai")) > 0.9


def test_spam_filter(spark, sample_dir):
    predictions = collect_rows(learning.learn_spam_filter(spark, sample_dir))
    assert all(
        0 <= score <= 1
        for score in predictions_by_text(predictions, sample_dir, "score").values()
    )
    truth_sql = f"SELECT comment_id, is_spam AS truth FROM {verdicts_sql('screen_replies')} WHERE trim(reply) <> ''"
    assert f1(held_out(predictions, sample_dir, truth_sql, "predicted_spam")) > 0.82


def test_topic_classifier(spark, sample_dir):
    predictions = collect_rows(learning.learn_topic_classifier(spark, sample_dir))
    guide = load_guide(spark, sample_dir)
    topic_lists = predictions_by_text(
        predictions, sample_dir, "predicted_topics"
    ).values()
    assert all(
        len(set(topics) & set(guide)) == len(topics) <= 3 for topics in topic_lists
    )
    truth_sql = f"SELECT comment_id, topics AS truth FROM {LATEST_LABELS}"
    pairs = held_out(predictions, sample_dir, truth_sql, "predicted_topics")
    assert (
        f1(
            [
                (topic in predicted, topic in truth)
                for predicted, truth in pairs
                for topic in guide
            ]
        )
        > 0.7
    )


def test_language_detector(spark, sample_dir):
    predictions = collect_rows(learning.learn_language_detector(spark, sample_dir))
    languages = predictions_by_text(predictions, sample_dir, "predicted_lang")
    assert all((lang is None) == (not text.strip()) for text, lang in languages.items())
    truth_sql = "SELECT comment_id, nullif(detected_lang, 'unknown') AS truth FROM labeled_comments ORDER BY row_no"
    assert (
        accuracy(held_out(predictions, sample_dir, truth_sql, "predicted_lang")) > 0.95
    )


def test_transcript_classifier(spark, sample_dir):
    predictions = collect_rows(learning.learn_transcript_classifier(spark, sample_dir))
    video_ids = {row["video_id"] for row in read_table_rows(sample_dir, "transcripts")}
    assert sorted(row["video_id"] for row in predictions) == sorted(video_ids)
    truth_sql = "SELECT video_id, bool_or(is_ai_related) AS truth FROM scored_videos GROUP BY video_id"
    assert (
        accuracy(
            held_out(predictions, sample_dir, truth_sql, "predicted_ai", "video_id")
        )
        > 0.75
    )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    def load_with_held_out_overrides(table, key, **values):
        is_held_out = classifiers.is_held_out(key)
        overrides = {
            column: when(is_held_out, lit(value)).otherwise(col(column))
            for column, value in values.items()
        }
        return load(spark, awkward_dir, table).withColumns(overrides)

    def fit_and_predict(flag, topic, lang, reply):
        labels = load_with_held_out_overrides(
            "labeled_comments",
            "comment_id",
            is_ai_related=flag,
            topics=[topic],
            detected_lang=lang,
        )
        comments = load(spark, awkward_dir, "raw_comments")
        transcripts = load(spark, awkward_dir, "transcripts")
        videos = load_with_held_out_overrides(
            "scored_videos", "video_id", is_ai_related=flag
        )
        models = [
            classifiers.fit_ai_classifier(labels),
            classifiers.fit_topic_classifier(labels, load_guide(spark, awkward_dir)),
            classifiers.fit_language_detector(labels).classifier,
            classifiers.fit_spam_filter(
                comments,
                load_with_held_out_overrides(
                    "screen_replies", "comment_id", reply=reply
                ),
            ),
            classifiers.fit_transcript_classifier(transcripts, videos),
        ]
        text_df = spark.createDataFrame(
            [("the AI will replace the teacher",)], "text string"
        )
        return [
            classifier.with_chances(text_df).first().chances for classifier in models
        ]

    for probs_a, probs_b in zip(
        fit_and_predict(True, "creativity", "xx", "spam: yes"),
        fit_and_predict(False, "AI ethics", "yy", "fine"),
    ):
        assert probs_a == pytest.approx(probs_b, rel=1e-6)


def test_saved_detector_can_replace_stop_word_detector(spark, tiny_dir, tmp_path):
    classifiers.fit_language_detector(
        load(spark, tiny_dir, "labeled_comments")
    ).classifier.save(spark, str(tmp_path))
    detector = classifiers.LearnedDetector(TextClassifier.load(spark, str(tmp_path)))
    comments = spark.createDataFrame(
        [("pt", "eu acho\nque não"), ("pt", "I think it was")], ["source_lang", "text"]
    )
    assert collect_column(filter_by_source_language(comments, detector), "text") == [
        "eu acho\nque não"
    ]


def test_single_class_training_data_gives_constant_score(spark, tiny_dir):
    labels = load(spark, tiny_dir, "labeled_comments").withColumn(
        "is_ai_related", lit(True)
    )
    predictions = classifiers.predict_flag(
        labels, classifiers.fit_ai_classifier(labels), "predicted"
    )
    assert set(collect_column(predictions, "score")) == {1.0}


def test_classifier_works_in_session_with_observed_metrics(spark, tiny_dir):
    labels = load(spark, tiny_dir, "labeled_comments")
    n_rows = labels.observe(Observation(), count("*")).count()
    predictions = classifiers.predict_flag(
        labels, classifiers.fit_ai_classifier(labels), "predicted"
    )
    assert len(collect_column(predictions, "score")) == n_rows


def test_rare_word_is_retained_in_large_vocabulary(spark):
    word_expr = "translate(string(id % 300000), '0123456789', 'abcdefghij')"
    common_df = spark.range(600_000).selectExpr(
        f"{word_expr} AS text", "string(id < 300000) AS label", "1D AS weight"
    )
    classifier = TextClassifier.fit(
        common_df.union(spark.sql("VALUES ('telling', 'true', 20D)")), naive_bayes()
    )
    text_df = spark.createDataFrame([("telling",), ("bcd",)], "text string")
    rare_score, common_score = collect_column(
        classifiers.predict_flag(text_df, classifier, "flag").orderBy(desc("text")),
        "score",
    )
    assert rare_score > 0.9 and common_score == pytest.approx(0.5, abs=0.01)


def test_every_video_gets_a_theme_regardless_of_term_frequency(spark):
    text_expr = (
        "if(id < 600, 'everywhere', concat('everywhere only', id)) AS normalized_text"
    )
    comments = spark.range(60_000).selectExpr(
        "'en' AS source_lang", "string(id div 600) AS video_id", text_expr
    )
    assert (
        sum(
            collect_column(
                themes.discover_themes(comments, n_themes=2, passes=1), "n_videos"
            )
        )
        == 100
    )


def test_recovers_synthetic_themes(spark):
    rng = random.Random(0)
    rows = [
        (
            "en",
            f"video{video}",
            " ".join(
                [
                    *(f"s{video % 12}w{rng.randrange(15)}" for _ in range(4)),
                    "everywhere",
                ]
            ),
        )
        for video in range(240)
        for _ in range(1_000 if video == 0 else 8)
    ]
    comments = spark.createDataFrame(
        rows, "source_lang string, video_id string, normalized_text string"
    )
    theme_rows = themes.discover_themes(comments, n_themes=16).collect()
    assert sum(theme.n_videos for theme in theme_rows) == 240
    assert sum(theme.theme_share for theme in theme_rows) == pytest.approx(1)
    subjects = [
        {term.split("w")[0] for term in theme.terms}
        for theme in theme_rows
        if theme.n_videos
    ]
    assert (
        len({subject for theme in subjects if len(theme) == 1 for subject in theme})
        >= 9
    )


@pytest.mark.parametrize("n_documents", [1, 120])
def test_blockwise_lda_matches_spark_ml(spark, n_documents):
    rng = random.Random(3)
    feature_indices = [
        rng.sample(range(300), rng.choice([1, 5, 40, 300])) for _ in range(n_documents)
    ]
    vectors = [
        Vectors.sparse(300, {feature: rng.uniform(0.1, 9) for feature in indices})
        for indices in feature_indices
    ]
    documents = materialize(
        spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    )
    expected = LDA(
        k=5,
        maxIter=4,
        seed=7,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.01,
    ).fit(documents)

    model = lda.fit(documents, "id", n_features=300, n_topics=5, passes=4, seed=7)
    assert model.weights.T == pytest.approx(expected.topicsMatrix().toArray(), rel=1e-7)
    assert model.prior == pytest.approx(
        expected.estimatedDocConcentration().toArray(), rel=1e-7
    )
    distributions = collect_column(
        lda.infer_topic_distributions(model, documents, "id").orderBy("id"), "mixture"
    )
    expected_distributions = collect_column(
        expected.transform(documents).orderBy("id"), "topicDistribution"
    )
    assert np.array(distributions) == pytest.approx(
        np.array(expected_distributions), rel=1e-7
    )


def test_accelerated_inference_on_long_document_converges_to_same_weights_in_fewer_steps(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    prior = np.full(20, 0.05)
    n_terms = 16_000
    term_topic_weights = rng.gamma(100, 0.01, (n_terms, 20))
    term_counts = rng.uniform(10, 40, n_terms)
    initial_weights = rng.gamma(100, 0.01, (1, 20))
    calls = []
    digamma = lda._digamma
    monkeypatch.setattr(
        lda, "_digamma", lambda weights: calls.append(1) or digamma(weights)
    )
    actual = lda._infer_topic_weights(
        np.array([n_terms]),
        np.arange(n_terms),
        term_counts,
        term_topic_weights,
        prior,
        initial_weights,
    )
    n_accelerated_calls = len(calls)
    expected, _ = lda._update_block_weights(
        initial_weights, term_topic_weights.T[None].copy(), term_counts[None], prior
    )
    assert actual == pytest.approx(expected, rel=1e-6)
    assert 3 * n_accelerated_calls < len(calls) - n_accelerated_calls


def test_themes_cover_both_languages(spark, sample_dir):
    theme_rows = learning.discover_discussion_themes(spark, sample_dir).collect()
    assert sorted(theme[:2] for theme in theme_rows) == [
        (lang, theme_no) for lang in ("en", "pt") for theme_no in range(1, 21)
    ]
    assert all(len(set(theme.terms)) == 10 for theme in theme_rows)
    nonempty_df = load_normalized_comments(spark, sample_dir).filter(
        "video_id IS NOT NULL AND normalized_text <> ''"
    )
    assert (
        sum(theme.n_videos for theme in theme_rows)
        == nonempty_df.select("source_lang", "video_id").distinct().count()
    )
