"""Queries that need a user-supplied model, passed as an argument or set in the session; see ``models.configured``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from commentlens.jobs.classify import classify
from commentlens.jobs.settings import LabelSettings
from commentlens.models import configured
from commentlens.models.base import Model
from commentlens.operators.screening import screen_comments
from commentlens.operators.transcripts import score_transcripts
from commentlens.plans.corpus import detect_language
from commentlens.sources.dataset import load, save, table_path
from commentlens.sources.workspace import new_folder_path


def screen_with_language_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Run the supplied screening model on all comments that meet the minimum length, and save the verdicts."""
    screened_df = screen_comments(
        load(spark, data_dir, "raw_comments"), model or configured.screen_model(spark)
    )
    return save(
        screened_df.select("row_no", "comment_id", "is_spam", "detected_lang"),
        "screening-verdicts",
    )


def classify_with_language_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Label the top comments with the supplied labelling model, and save them."""
    settings = LabelSettings(
        table_path(data_dir, "raw_comments"), new_folder_path(spark, "labels")
    )
    return classify(spark, settings, model or configured.label_model(spark))


def score_transcripts_with_language_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Summarise and score every transcript with the supplied labelling model, and save a table for ``explore``.

    Transcripts have no timestamp, so ``published_at`` is null.
    """
    scored_df = score_transcripts(
        load(spark, data_dir, "transcripts"), model or configured.label_model(spark)
    )
    return save(
        scored_df.drop("transcript").withColumn(
            "published_at", lit(None).cast("string")
        ),
        "scored-videos",
    )


def detect_language_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every comment with the configured pretrained detector."""
    return detect_language(spark, data_dir, configured.language_detector(spark))
