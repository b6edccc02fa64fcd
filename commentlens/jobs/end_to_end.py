"""Run the screening, labelling and reporting pipeline end to end."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from commentlens.jobs.classify import classify
from commentlens.jobs.report import read_video_lists, write_report
from commentlens.jobs.screen import input_version, screen_sources
from commentlens.jobs.settings import LabelSettings
from commentlens.models.base import Model
from commentlens.operators.catalog import attach_metadata
from commentlens.sources.csv_files import Source


def screen_classify_report(
    spark: SparkSession,
    comment_sources: Sequence[Source],
    video_sources: Sequence[Source],
    output_dir: str,
    screen_model: Model,
    label_model: Model | None = None,
    settings: LabelSettings | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write ``clean``, ``labels`` and ``report`` under ``output_dir``, and return a summary per labelled video.

    Each stage reads the previous stage's saved output. Rerun to resume after an interruption: saved labels and
    completed screening results for the same files are reused. Pass a new ``run_id`` to force rescreening.
    """
    run_id = run_id or input_version(spark, comment_sources)
    run_settings = replace(
        settings or LabelSettings(),
        input_file=f"{output_dir}/clean",
        output_file=f"{output_dir}/labels",
    )
    videos_df = read_video_lists(spark, video_sources)
    clean_df = screen_sources(
        spark, comment_sources, run_settings.input_file, screen_model, run_id
    )
    labels_df = classify(spark, run_settings, label_model)
    write_report(labels_df, videos_df, f"{output_dir}/report")
    return _summarize(clean_df, labels_df, videos_df)


def _summarize(
    clean_df: DataFrame, labels_df: DataFrame, videos_df: DataFrame
) -> DataFrame:
    stats_df = labels_df.groupBy("video_id").agg(
        expr("count(*) AS n_labeled"),
        expr("count_if(is_ai_related) AS n_ai_related"),
        expr("max_by(comment_id, struct(like_count, -row_no)) AS top_comment_id"),
        expr("sort_array(array_distinct(flatten(collect_set(topics)))) AS topics"),
    )
    clean_counts_df = clean_df.groupBy("video_id").agg(count("*").alias("n_clean"))
    return attach_metadata(
        stats_df.join(clean_counts_df, "video_id", "left").fillna(0, ["n_clean"]),
        videos_df,
    ).select(
        "video_id",
        "title",
        "channel_title",
        "n_clean",
        "n_labeled",
        "n_ai_related",
        "top_comment_id",
        "topics",
    )
