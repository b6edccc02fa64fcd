"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from commentlens.plans.common_sql import (
    CLEAN_ROWS,
    LABEL_COLUMNS,
    LONG_ROWS,
    TOP_ROWS,
    cue_labels_sql,
    utc_timestamp_sql,
)

_DATED_LABELS = f"""(
    SELECT *, {utc_timestamp_sql("published_at")} AS published FROM labeled_comments
    WHERE raw_output IS NULL AND published IS NOT NULL)"""

_FIRST_NEW_ROWS = f"""(
    SELECT * FROM {LONG_ROWS} WHERE comment_id NOT IN (SELECT comment_id FROM labeled_comments)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY row_no) = 1)"""

SCREEN_STREAM = f"SELECT * FROM {CLEAN_ROWS}"

STREAM_TOP_COMMENTS = f"""
SELECT video_id, place, row_no, comment_id, like_count, n_seen
FROM {TOP_ROWS} JOIN (SELECT video_id, count(*) AS n_seen FROM raw_comments GROUP BY video_id) USING (video_id)
"""

STREAM_CLASSIFY_NEW_COMMENTS = f"""
SELECT comment_id, row_no, video_id, {LABEL_COLUMNS} FROM {cue_labels_sql(_FIRST_NEW_ROWS)}
"""

STREAM_MONTHLY_AI_SHARE = f"""
SELECT strftime(published, '%Y-%m') AS year_month, count(*) FILTER (NOT is_ai_related) AS n_false,
       count(*) FILTER (is_ai_related) AS n_true, 100 * n_true / count(*) AS pct_true
FROM {_DATED_LABELS} WHERE is_ai_related IS NOT NULL GROUP BY year_month
"""

STREAM_WEEKLY_TOPIC_COUNTS = f"""
SELECT date_trunc('week', published)::date AS week_start, topic, count(DISTINCT comment_id) AS n_comments
FROM (SELECT *, unnest(topics) AS topic FROM {_DATED_LABELS}) WHERE topic IS NOT NULL GROUP BY week_start, topic
"""
