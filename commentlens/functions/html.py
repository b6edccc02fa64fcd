"""Templates and column expressions for rendering the HTML report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    transform,
    when,
)

from commentlens.functions.text import null_to_empty

WATCH_URL = "https://www.youtube.com/watch?v="

# The ampersand must come first to avoid double-escaping the other entities.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

PAGE_START = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>Labelled comments by video</title>
<style>
body { font: 15px/1.45 system-ui, sans-serif; max-width: 72rem; margin: 2rem auto; padding: 0 1rem; }
h2 { font-size: 1.1rem; margin: 2.5rem 0 .5rem; }
h2 small { font-weight: normal; opacity: .65; margin-left: .75rem; }
table { width: 100%; border-spacing: 0; }
th, td { padding: .4rem .6rem; border-bottom: 1px solid gainsboro; text-align: start; vertical-align: top; }
td:first-child { width: 55%; white-space: pre-wrap; overflow-wrap: anywhere; }
.ai-related-true { background: honeydew; }
.tag { border: 1px solid silver; border-radius: .3rem; margin-right: .3rem; padding: 0 .3rem; white-space: nowrap; }
</style></head><body>
<h1>Labelled comments by video</h1>
"""
PAGE_END = "\n</body></html>"
SECTION_END = "\n</table></section>"


def video_url(video_id: Column | str) -> Column:
    return concat(lit(WATCH_URL), video_id)


def escape(text: Column | str) -> Column:
    """Escape text for use inside an HTML element. Null becomes an empty string."""
    escaped = null_to_empty(text)
    for character, entity in ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def render_tags(tags: Column | str) -> Column:
    """Render each non-null array element as a tag span, preserving order."""
    spans = transform(
        array_compact(tags),
        lambda tag: concat(lit('<span class="tag">'), escape(tag), lit("</span>")),
    )
    return concat_ws("", spans)


def render_report_row(
    text: Column | str, ai_flag: Column, topics: Column | str, keywords: Column | str
) -> Column:
    """Render a comment as a table row. A null ``ai_flag`` is displayed as No."""
    return format_string(
        '<tr class="ai-related-%s"><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>',
        when(ai_flag, "true").otherwise("false"),
        escape(text),
        when(ai_flag, "✅ Yes").otherwise("❌ No"),
        render_tags(topics),
        render_tags(keywords),
    )


def render_section_start(title: Column | str, channel: Column | str) -> Column:
    """Render a video's section heading and table header."""
    return format_string(
        "<section><h2>%s<small>%s</small></h2>\n"
        "<table><tr><th>Comment</th><th>About AI</th><th>Topics</th><th>Keywords</th></tr>\n",
        escape(title),
        escape(channel),
    )
