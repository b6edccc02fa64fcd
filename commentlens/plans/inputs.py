"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.models.detectors import StopWordDetector
from commentlens.models.offline import CueTermModel
from commentlens.operators.language import filter_by_source_language
from commentlens.operators.normalization import normalize
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.sources.dataset import load, load_stop_words


def load_offline_model(spark: SparkSession, data_dir: str) -> CueTermModel:
    return CueTermModel(load(spark, data_dir, "cue_terms"))


def load_normalized_comments(
    spark: SparkSession, data_dir: str, own_language_only: bool = False
) -> DataFrame:
    """Load the English and Portuguese comments and normalise each with the rules for its source language."""
    comments = load(spark, data_dir, "raw_comments")
    stop_words = load_stop_words(spark, data_dir)
    selected = (
        filter_by_source_language(comments, StopWordDetector(stop_words))
        if own_language_only
        else repartition_if_needed(comments)
    )
    return normalize(
        selected, col("source_lang"), stop_words, load(spark, data_dir, "lemmas")
    )
