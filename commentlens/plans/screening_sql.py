"""DuckDB SQL equivalents of the screening queries."""

from commentlens.models.tasks import SCREEN
from commentlens.plans.common_sql import (
    VIDEO_CATALOG,
    LONG_ROWS,
    verdicts_sql,
    word_count,
)

SCREEN_PROMPTS = f"""
SELECT row_no, comment_id, $${SCREEN.instructions}$$ AS system_message,
       'Analyze: "' || replace(substring(text, 1, 400), chr(10), ' ') || '"' AS user_message,
       'Analysis:' || chr(10) || '- Indicators:' AS answer_start
FROM {LONG_ROWS}
"""

SCREEN_VERDICTS = (
    f"SELECT comment_id, is_spam, detected_lang FROM {verdicts_sql('screen_replies')}"
)

SCREENING_FUNNEL = f"""
WITH judged AS (
    SELECT *, {word_count("text")} > 3 AS is_long
    FROM {verdicts_sql("raw_comments LEFT JOIN screen_replies USING (comment_id)")})
SELECT source_lang, count(*) AS n_total, count(*) FILTER (NOT is_long) AS n_short,
       count(*) FILTER (is_long AND is_spam) AS n_spam, count(*) FILTER (is_long AND NOT is_spam) AS n_kept,
       count(*) FILTER (is_long AND NOT is_spam AND {word_count("reply")} = 0) AS n_unanswered,
       n_kept / n_total AS kept_share
FROM judged GROUP BY source_lang
"""

CHANNEL_SPAM_RATES = f"""
WITH per_video AS (
    SELECT video_id, count(*) AS judged, count(*) FILTER (is_spam) AS spam
    FROM (SELECT DISTINCT video_id, comment_id FROM raw_comments WHERE video_id IS NOT NULL)
    JOIN ({SCREEN_VERDICTS}) USING (comment_id) GROUP BY video_id)
SELECT channel_title, count(*) AS n_videos, sum(judged)::bigint AS n_judged, sum(spam)::bigint AS n_spam,
       n_spam / n_judged AS spam_share, first(video_id ORDER BY spam DESC, video_id) FILTER (spam > 0) AS worst_video_id
FROM per_video LEFT JOIN {VIDEO_CATALOG} USING (video_id) GROUP BY channel_title
"""
