"""Build a report of labelled comments with one section per video, in order of first appearance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    when,
)

from commentlens.functions import html
from commentlens.operators.catalog import attach_metadata
from commentlens.operators.ordering import with_global_row_number
from commentlens.operators.partitioning import lookup_join, materialize_if_large
from commentlens.operators.selection import order_by_likes, first_n_rows

ROWS_PER_PAGE = 10_000
MAX_BROADCAST_VIDEOS = 10_000
DISPLAY_COLUMNS = (
    "video_id",
    "comment_id",
    "text",
    "like_count",
    "is_ai_related",
    "topics",
    "keywords",
)


def build_report_rows(
    labels: DataFrame, videos: DataFrame, n_videos: int | None = None
) -> DataFrame:
    """Return the comments for the first ``n_videos`` videos (all by default), joined with video metadata.

    ``section_no`` numbers the videos and ``line_no`` numbers the rows across the report. Each section is sorted by
    likes, descending. The sort is range-partitioned, so a video with many comments can span several partitions.
    """
    first_seen = labels.groupBy("video_id").agg(F.min("row_no").alias("first_row_no"))
    order_by = ["first_row_no", "video_id"]
    display_rows = labels.select("row_no", *DISPLAY_COLUMNS)
    if n_videos is None or n_videos > MAX_BROADCAST_VIDEOS:
        sections = with_global_row_number(
            attach_metadata(first_seen, videos), order_by, "section_no"
        )
        sections = (
            sections.filter(col("section_no") <= n_videos) if n_videos else sections
        )
        report_rows = lookup_join(display_rows, sections, "video_id", "row_no", "inner")
    else:
        sections = first_n_rows(first_seen, order_by, n_videos, "section_no")
        selected_videos = videos.join(broadcast(sections), "video_id", "left_semi")
        report_rows = display_rows.join(
            broadcast(attach_metadata(sections, selected_videos)), "video_id"
        )
    return with_global_row_number(
        report_rows, ["section_no", *order_by_likes()], "line_no"
    )


def build_report_table(report_rows: DataFrame) -> DataFrame:
    """Convert ``build_report_rows`` output to an unescaped display table, with ``place`` as the rank per section."""
    section_starts = materialize_if_large(
        report_rows.groupBy("section_no").agg(F.min("line_no").alias("first_line_no"))
    )
    return lookup_join(
        report_rows, section_starts, "section_no", "line_no", "inner"
    ).selectExpr(
        "section_no",
        "int(line_no - first_line_no + 1) AS place",
        "video_id",
        "title",
        "channel_title",
        "comment_id",
        "text",
        "if(is_ai_related, 'Yes', 'No') AS ai_related",
        "topics",
        "keywords",
    )


def build_report_sections(report_rows: DataFrame) -> DataFrame:
    """Aggregate ``build_report_rows`` output to one row per section, concatenating its HTML table rows.

    The resulting string must fit within Spark's 2 GB limit for a single value. The HTML files have no such limit.
    """
    section_cols = ["video_id", "section_no", "title", "channel_title"]
    rows_html = expr(
        "concat_ws('', sort_array(collect_list(struct(line_no, rows_html))).rows_html) AS rows_html"
    )
    chunks = (
        report_rows.withColumn("rows_html", _row_html())
        .groupBy(*section_cols, expr(f"line_no div {ROWS_PER_PAGE}"))
        .agg(expr("min(line_no) AS line_no"), count("*").alias("n_comments"), rows_html)
    )
    return chunks.groupBy(*section_cols).agg(
        F.sum("n_comments").alias("n_comments"), rows_html
    )


def render_single_page_body(report_rows: DataFrame) -> DataFrame:
    """Render ``build_report_rows`` output as ``html`` fragments for a single page, leaving the last section unclosed.

    Each ``block`` is sorted within one partition. Blocks overlap by one row so that ``lag`` can detect section
    boundaries; the overlapping row is then dropped.
    """
    block_ids = expr(
        f"explode(sequence((line_no - 1) div {ROWS_PER_PAGE}, line_no div {ROWS_PER_PAGE}))"
    )
    heading = concat_ws(
        "", when(isnotnull("before"), html.SECTION_END), _section_heading_html()
    )
    line_html = concat_ws(
        "", when(~equal_null("before", "section_no"), heading), _row_html()
    )
    return (
        report_rows.withColumn("block", block_ids)
        .withColumn(
            "before",
            lag("section_no").over(Window.partitionBy("block").orderBy("line_no")),
        )
        .filter(f"line_no > block * {ROWS_PER_PAGE}")
        .select("block", "line_no", line_html.alias("html"))
        .sortWithinPartitions("block", "line_no")
        .drop("line_no")
    )


def render_paginated_body(report_rows: DataFrame, rows_per_page: int) -> DataFrame:
    """Render ``build_report_rows`` output as paginated ``html`` fragments, each ``page`` sorted within one partition.

    A section that spans a page break repeats its heading on the next page.
    """
    page_window = Window.partitionBy("page").orderBy("line_no")
    prev_section = lag("section_no").over(page_window)
    next_section = lead("section_no").over(page_window)
    line_html = concat_ws(
        "",
        when(~equal_null(prev_section, "section_no"), _section_heading_html()),
        _row_html(),
        when(~equal_null(next_section, "section_no"), html.SECTION_END),
    )
    paginated = report_rows.withColumn(
        "page", expr(f"(line_no - 1) div {rows_per_page:d} + 1")
    )
    return (
        paginated.select("page", "line_no", line_html.alias("html"))
        .sortWithinPartitions("page", "line_no")
        .drop("line_no")
    )


def _section_heading_html() -> Column:
    return html.render_section_start("title", "channel_title")


def _row_html() -> Column:
    return html.render_report_row("text", col("is_ai_related"), "topics", "keywords")
