"""Create models from the Spark session config, for example ``--conf spark.commentlens.labelModel=/models/chat-8b``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from commentlens.models.detectors import FastTextIdentifier, PretrainedDetector
from commentlens.models.engines import VllmEngine
from commentlens.models.hosted import HostedModel

SCREEN_MODEL = "spark.commentlens.screenModel"
LABEL_MODEL = "spark.commentlens.labelModel"
LANGUAGE_MODEL = "spark.commentlens.languageModel"


def screen_model(spark: SparkSession) -> HostedModel:
    """Return the small chat model configured by ``SCREEN_MODEL``."""
    return HostedModel(VllmEngine(_get_model_name(spark, SCREEN_MODEL)))


def label_model(spark: SparkSession) -> HostedModel:
    """Return the large chat model configured by ``LABEL_MODEL``."""
    return HostedModel(VllmEngine(_get_model_name(spark, LABEL_MODEL)))


def language_detector(spark: SparkSession) -> PretrainedDetector:
    """Return a detector using the fastText model configured by ``LANGUAGE_MODEL``."""
    return PretrainedDetector(
        FastTextIdentifier(_get_model_name(spark, LANGUAGE_MODEL))
    )


def _get_model_name(spark: SparkSession, config_key: str) -> str:
    name = spark.conf.get(config_key, None)
    if not name:
        raise ValueError(
            f"This query needs a model of yours. Set {config_key} to its id or its path on the executors."
        )
    return name
