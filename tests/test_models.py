"""Test models that run on the executors. vLLM and fastText are replaced by fakes, and all replies are synthetic."""

import json
import math

import pytest

from commentlens.jobs.explore import explore, summarize_charts
from commentlens.models import configured, tasks
from commentlens.models.detectors import PretrainedDetector, StopWordDetector
from commentlens.models.engines import VllmEngine
from commentlens.operators.labeling import (
    classify_comments,
    classify_groups,
    classify_transcripts,
)
from commentlens.plans import corpus
from commentlens.sources.dataset import load, load_guide
from tests.fake_models import StubbedFastTextIdentifier
from tests.helpers import settings, read_table_rows


def comments(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "row_no long, text string")


def test_pretrained_detector_removes_newlines_and_skips_blank_text(spark):
    detected_df = PretrainedDetector(StubbedFastTextIdentifier()).detect(
        comments(spark, None, "olá\npt", " \n", "hello en")
    )
    assert dict(detected_df.select("row_no", "detected_language").collect()) == {
        0: None,
        1: "pt",
        2: None,
        3: "en",
    }


def test_session_config_selects_models(spark):
    for get_model in (
        configured.label_model,
        configured.screen_model,
        configured.language_detector,
    ):
        with pytest.raises(
            ValueError, match="needs a model of yours. Set spark.commentlens"
        ):
            get_model(spark)
    model_config = {
        configured.LABEL_MODEL: "large",
        configured.SCREEN_MODEL: "small",
        configured.LANGUAGE_MODEL: "lid.bin",
    }
    with settings(spark, model_config):
        assert configured.label_model(spark).engine == VllmEngine("large")
        assert configured.screen_model(spark).engine == VllmEngine("small")
        assert configured.language_detector(spark).name == "lid.bin"


def test_default_guide_matches_cue_term_topics(spark, tiny_dir):
    assert sorted(tasks.COMMENT_TOPICS) == load_guide(spark, tiny_dir)


def test_bundled_detector_mostly_matches_source_language(spark, tiny_dir):
    detected = dict(
        corpus.detect_language(spark, tiny_dir, StopWordDetector.bundled())
        .drop("comment_id")
        .collect()
    )
    rows = read_table_rows(tiny_dir, "raw_comments")
    assert all(
        (detected[row["row_no"]] is None) == (not (row["text"] or "").strip())
        for row in rows
    )
    assert sum(
        detected[row["row_no"]] == row["source_lang"] for row in rows
    ) > 0.65 * len(rows)
