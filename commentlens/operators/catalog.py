"""Deduplicate video metadata and join it to comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from commentlens.operators.partitioning import lookup_join

PREFERRED_LANGUAGE = "pt"


def build_video_catalog(
    videos: DataFrame, preferred_lang: str = PREFERRED_LANGUAGE
) -> DataFrame:
    """Return each video's first listing, preferring those in ``preferred_lang``, and its ``n_listings``."""
    precedence = struct(col("source_lang") != preferred_lang, "row_no")
    listing = min_by(struct("title", "channel_title", "source_lang"), precedence)
    return (
        videos.filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(listing.alias("listing"), count("*").alias("n_listings"))
        .select("video_id", "listing.*", "n_listings")
    )


def attach_metadata(
    df: DataFrame, videos: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Add ``title``, ``channel_title`` and ``is_listed`` without dropping or duplicating rows.

    Pass a ``salt_by`` column, such as ``row_no``, if ``df`` may be skewed on ``video_id``.
    """
    metadata = build_video_catalog(videos).selectExpr(
        "video_id", "title", "channel_title", "true AS is_listed"
    )
    joined = (
        lookup_join(df, metadata, "video_id", salt_by)
        if salt_by
        else df.join(metadata, "video_id", "left")
    )
    return joined.fillna(False, ["is_listed"])
