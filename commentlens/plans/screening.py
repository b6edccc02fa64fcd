"""Queries for comment screening and spam analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators import screening, spam
from commentlens.sources.dataset import load


def screen_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a screening prompt for each comment with more than three words, ready for any batch inference service."""
    prompts_df = screening.screen_prompts(load(spark, data_dir, "raw_comments"))
    return prompts_df.select(
        "row_no", "comment_id", "system_message", "user_message", "answer_start"
    )


def screen_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored screening reply into a spam flag and a language code."""
    verdicts_df = screening.with_verdicts(load(spark, data_dir, "screen_replies"))
    return verdicts_df.select("comment_id", "is_spam", "detected_lang")


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments dropped as too short or spam, and those kept without a verdict, per source language."""
    return screening.screening_funnel(
        load(spark, data_dir, "raw_comments"), load(spark, data_dir, "screen_replies")
    )


def channel_spam_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's spam rate and its video with the most spam comments."""
    comments_df = load(spark, data_dir, "raw_comments")
    replies_df = load(spark, data_dir, "screen_replies")
    return spam.channel_spam_rates(
        comments_df, replies_df, load(spark, data_dir, "videos")
    )


def domain_spam_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentioned domain with its reach and the spam rate of the comments that mention it."""
    return spam.domain_spam_shares(
        load(spark, data_dir, "raw_comments"), load(spark, data_dir, "screen_replies")
    )


def linked_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group domains by co-occurrence to detect spam campaigns that rotate hosts."""
    return spam.linked_domain_groups(load(spark, data_dir, "raw_comments"))
