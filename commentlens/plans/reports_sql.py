"""DuckDB SQL equivalents of the report queries."""

from commentlens.plans.common_sql import VIDEO_CATALOG


def _escape_html_sql(text_expr: str) -> str:
    return f"""{text_expr}.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')"""


def _render_tags_sql(tags_expr: str) -> str:
    span_expr = (
        f"""'<span class="tag">' || {_escape_html_sql("(entry)")} || '</span>'"""
    )
    return f"array_to_string([{span_expr} FOR entry IN {tags_expr} IF entry IS NOT NULL], '')"


ATTACH_VIDEO_METADATA = f"""
SELECT row_no, comment_id, video_id, is_ai_related, title, channel_title, n_listings IS NOT NULL AS is_listed
FROM labeled_comments LEFT JOIN {VIDEO_CATALOG} USING (video_id)
"""

VIDEO_REPORT_ALL = f"""
SELECT video_id, row_number() OVER (ORDER BY min(row_no)) AS section_no, title, channel_title, count(*) AS n_comments,
       string_agg(concat(
           '<tr class="ai-related-', coalesce(is_ai_related, false), '"><td>', {_escape_html_sql("(text)")}, '</td><td>',
           if(is_ai_related, '✅ Yes', '❌ No'), '</td><td>', {_render_tags_sql("topics")}, '</td><td>', {_render_tags_sql("keywords")},
           '</td></tr>'), '' ORDER BY like_count DESC NULLS LAST, row_no) AS rows_html
FROM labeled_comments LEFT JOIN {VIDEO_CATALOG} USING (video_id) GROUP BY video_id, title, channel_title
"""
