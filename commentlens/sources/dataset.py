"""Schemas and loaders for the comment dataset, whose tables are stored as ``NAME.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.session import apply_defaults
from commentlens.sources.tables import SavedTable
from commentlens.sources.word_lists import (
    StopWords,
    collect_stop_words,
    collect_guide_topics,
)
from commentlens.sources.workspace import new_folder_path

SCHEMAS = {
    # One row per fetch of a comment; row_no is the load order.
    "raw_comments": """
        row_no bigint, comment_id string, video_id string, text string, like_count bigint, published_at string,
        source_lang string, fetched_at timestamp""",
    # Raw CSV exports, one file per row.
    "comment_exports": "file_name string, source_lang string, csv_text string",
    # The per-language video lists; a video may be listed more than once.
    "videos": "row_no bigint, video_id string, title string, channel_title string, source_lang string",
    "transcripts": "video_id string, title string, transcript string",
    # Video-level model classifications with confidence scores.
    "scored_videos": """
        video_id string, title string, summary string, published_at string, is_ai_related boolean,
        topics array<string>, keywords array<string>,
        conf_total double, conf_rationale double, conf_classification double""",
    # Output of labeling runs; raw_output is set when the model's reply could not be parsed.
    "labeled_comments": """
        row_no bigint, comment_id string, video_id string, text string, like_count bigint, published_at string,
        detected_lang string, keywords array<string>, topics array<string>, is_ai_related boolean,
        is_ai_generated_content boolean, raw_output string""",
    # Raw model replies for a single comment, a batch of comments and a video's top comments, respectively.
    "screen_replies": "comment_id string, reply string",
    "batch_replies": "batch_id bigint, replied_at timestamp, comment_ids array<string>, reply string",
    "group_replies": "reply_id bigint, video_id string, reply string",
    # Raw model replies for transcripts, with tokens and per-token log probabilities.
    "transcript_replies": """
        reply_id bigint, video_id string, title string, published_at string, reply string, tokens array<string>,
        logprobs array<double>""",
    # Lookup tables that do not grow with the dataset.
    "stop_words": "lang string, word string",
    "lemmas": "form string, lemma string",
    "cue_terms": "term string, topic string, group_topic string, marks_ai boolean, marks_generated boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def load_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    return collect_stop_words(load(spark, data_dir, "stop_words"))


def load_guide(spark: SparkSession, data_dir: str, column: str = "topic") -> list[str]:
    """Load the comment-level topics, or the video-level topics if ``column`` is ``group_topic``."""
    return collect_guide_topics(load(spark, data_dir, "cue_terms"), column)


def save(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new folder whose name starts with ``prefix`` and read it back."""
    return SavedTable(
        df.sparkSession, new_folder_path(df.sparkSession, prefix)
    ).replace(df)
