"""Filter comments by detected language and compare language detection methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from commentlens.models.base import LanguageDetector
from commentlens.models.detectors import UNDETERMINED
from commentlens.operators.frequencies import retention_stats, row_counts
from commentlens.operators.partitioning import materialize_if_large
from commentlens.operators.screening import attach_verdicts

MATCHES_SOURCE_LANGUAGE = "detected_language = source_lang"


def filter_by_source_language(
    comments: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Add ``detected_language`` and keep the comments where it matches ``source_lang``."""
    return detector.detect(comments).filter(MATCHES_SOURCE_LANGUAGE)


def language_retention(comments: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Compute retention statistics for ``filter_by_source_language`` per source language."""
    return retention_stats(
        detector.detect(comments), expr(MATCHES_SOURCE_LANGUAGE), "source_lang"
    )


def language_agreement(
    comments: DataFrame, replies: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Count screened comments by the languages assigned by the source file, the screening model and the detector."""
    detected = materialize_if_large(
        detector.detect(comments).select(
            "row_no", "comment_id", "source_lang", "detected_language"
        )
    )
    languages = attach_verdicts(detected, replies, "inner").selectExpr(
        "source_lang",
        "detected_lang AS model_lang",
        f"coalesce(detected_language, '{UNDETERMINED}') AS text_lang",
    )
    counts = row_counts(languages, "source_lang", "model_lang", "text_lang")
    source_total = F.sum("n_rows").over(Window.partitionBy("source_lang"))
    return counts.withColumn("share_of_source", col("n_rows") / source_total)
