"""Generate an HTML report from the label table and the video lists."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators.report import (
    DISPLAY_COLUMNS,
    render_single_page_body,
    render_paginated_body,
    build_report_rows,
)
from commentlens.sources.csv_files import VIDEO_COLUMNS, Source, read_sources
from commentlens.sources.pages import write_page, write_pages
from commentlens.sources.tables import read_table, with_row_no

REPORT_VIDEOS = 10


class Report(NamedTuple):
    """A report's rows and its HTML files in page order."""

    rows: DataFrame
    pages: list[str]


def read_video_lists(spark: SparkSession, sources: Iterable[Source]) -> DataFrame:
    """Read the per-language video files and union them by column name."""
    return read_sources(spark, sources, VIDEO_COLUMNS, required=["video_id"])


def report_from_files(
    spark: SparkSession,
    labels_path: str,
    video_sources: Iterable[Source],
    output_path: str,
    n_videos: int | None = REPORT_VIDEOS,
    rows_per_page: int | None = None,
) -> Report:
    """Write a report for the first ``n_videos`` of a saved label table, or for all videos if it is ``None``."""
    labels = with_row_no(read_table(spark, labels_path, DISPLAY_COLUMNS))
    return write_report(
        labels,
        read_video_lists(spark, video_sources),
        output_path,
        n_videos,
        rows_per_page,
    )


def write_report(
    labels: DataFrame,
    videos: DataFrame,
    output_path: str,
    n_videos: int | None = REPORT_VIDEOS,
    rows_per_page: int | None = None,
) -> Report:
    """Write the report under ``output_path``, paginated if ``rows_per_page`` is set and as a single page otherwise."""
    rows = build_report_rows(labels, videos, n_videos)
    if rows_per_page:
        return Report(
            rows, write_pages(render_paginated_body(rows, rows_per_page), output_path)
        )
    return Report(rows, write_page(render_single_page_body(rows), output_path))
