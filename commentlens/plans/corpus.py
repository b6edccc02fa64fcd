"""Text queries: language detection, normalisation, length statistics and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.jobs.profile import profile_corpus
from commentlens.models.base import LanguageDetector
from commentlens.models.detectors import StopWordDetector
from commentlens.operators import (
    exports,
    language,
    normalization,
    sketches,
    transcripts,
    vocabulary,
)
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.plans.inputs import load_normalized_comments
from commentlens.sources.dataset import load, load_stop_words
from commentlens.sources.tables import union_sources
from commentlens.sources.word_lists import union_stop_words
from commentlens.sources.workspace import new_folder_path

_NORMALIZED_COLUMNS = ("row_no", "comment_id", "normalized_text", "extracted_domains")


def normalize_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise the English comments, remove stop words and extract the domains they mention."""
    comments = repartition_if_needed(
        load(spark, data_dir, "raw_comments").filter("source_lang = 'en'")
    )
    stop_words = load_stop_words(spark, data_dir)
    lemmas = load(spark, data_dir, "lemmas")
    return normalization.normalize_english(comments, stop_words, lemmas).select(
        *_NORMALIZED_COLUMNS
    )


def normalize_portuguese(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the Portuguese comments, preserving negations, and extract the domains they mention."""
    comments = repartition_if_needed(
        load(spark, data_dir, "raw_comments").filter("source_lang = 'pt'")
    )
    return normalization.normalize_portuguese(
        comments, load_stop_words(spark, data_dir)
    ).select(*_NORMALIZED_COLUMNS)


def normalization_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each normalisation step removes from the comments, per language."""
    return normalization.measure_step_effects(
        repartition_if_needed(load(spark, data_dir, "raw_comments"))
    )


def detect_language(
    spark: SparkSession, data_dir: str, detector: LanguageDetector | None = None
) -> DataFrame:
    """Detect each comment's language with ``detector``, which defaults to the stop word detector."""
    detector = detector or StopWordDetector(load_stop_words(spark, data_dir))
    return detector.detect(load(spark, data_dir, "raw_comments")).select(
        "row_no", "comment_id", "detected_language"
    )


def language_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source language, compute the share of comments whose detected language matches it."""
    detector = StopWordDetector(load_stop_words(spark, data_dir))
    return language.language_retention(load(spark, data_dir, "raw_comments"), detector)


def language_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the source language against the screening model's and the text detector's predictions."""
    comments = load(spark, data_dir, "raw_comments")
    replies = load(spark, data_dir, "screen_replies")
    return language.language_agreement(
        comments, replies, StopWordDetector(load_stop_words(spark, data_dir))
    )


def word_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words before and after normalisation for comments whose detected language matches ``source_lang``."""
    normalized = load_normalized_comments(spark, data_dir, own_language_only=True)
    return normalization.with_word_counts(normalized).select(
        "row_no", "source_lang", *normalization.WORD_COUNTS
    )


def word_count_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical cumulative distribution of normalised comment lengths per language."""
    return normalization.length_distribution(word_count_features(spark, data_dir))


def profile_english_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the English CSV exports and return comment length statistics as whole numbers."""
    return _run_corpus_profile(
        spark,
        data_dir,
        "en",
        lemmas=load(spark, data_dir, "lemmas"),
        whole_numbers=True,
    )


def profile_portuguese_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the Portuguese CSV exports and return comment length statistics."""
    return _run_corpus_profile(spark, data_dir, "pt")


def _run_corpus_profile(
    spark: SparkSession, data_dir: str, lang: str, **options
) -> DataFrame:
    comments = exports.parse_comments(
        exports.split_records(load(spark, data_dir, "comment_exports"))
    )
    output_dir = new_folder_path(spark, f"profile-{lang}")
    return profile_corpus(
        comments, lang, output_dir, load_stop_words(spark, data_dir), **options
    ).summary


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full vocabulary of the normalised comments per language, as input for topic modelling."""
    return vocabulary.corpus_vocabulary(load_normalized_comments(spark, data_dir))


def distinctive_video_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords from each video's comments by TF-IDF, without using a model."""
    stop_words = union_stop_words(load_stop_words(spark, data_dir))
    return vocabulary.distinctive_terms(
        load(spark, data_dir, "raw_comments"), stop_words
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bigrams that make up at least 0.2% of a language's bigrams, using bounded memory."""
    stop_words = union_stop_words(load_stop_words(spark, data_dir))
    return vocabulary.frequent_phrases(
        load(spark, data_dir, "raw_comments"), stop_words
    )


def approx_text_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of comment and transcript lengths, for sizing a model's context window."""
    lengths = [
        load(spark, data_dir, "raw_comments").selectExpr(
            "bigint(length(text)) AS comments"
        ),
        load(spark, data_dir, "transcripts").selectExpr(
            "bigint(length(transcript)) AS transcripts"
        ),
    ]
    estimates = (
        sketches.approx_percentiles(df, df.columns, [50, 75, 90, 95, 99])
        for df in lengths
    )
    return union_sources(estimates).withColumnRenamed("measure", "corpus")


def collapse_transcript_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove consecutive duplicate words, phrases and caption lines from every transcript."""
    collapsed = transcripts.collapse_transcripts(load(spark, data_dir, "transcripts"))
    return collapsed.select("video_id", "collapsed", "chars_removed")
