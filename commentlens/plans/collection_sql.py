"""DuckDB reference SQL for the collection queries."""

from commentlens.plans.common_sql import utc_timestamp_sql, word_count

VALIDATE_COMMENTS = f"""
WITH checked AS (
    SELECT row_no, comment_id, [
        if(video_id IS NULL, 'no_video', NULL),
        if({word_count("text")} = 0, 'blank_text', NULL),
        if(like_count IS NULL OR like_count < 0, 'bad_likes', NULL),
        if({utc_timestamp_sql("published_at")} IS NULL, 'bad_time', NULL),
        if(row_number() OVER (PARTITION BY comment_id ORDER BY row_no) > 1, 'repeat', NULL)] AS findings
    FROM raw_comments)
SELECT row_no, comment_id, [finding FOR finding IN findings IF finding IS NOT NULL] AS problems
FROM checked WHERE list_count(findings) > 0
"""

SORT_COMMENTS = """
SELECT row_no, row_number() OVER (ORDER BY video_id NULLS LAST, like_count DESC NULLS LAST, row_no) AS place,
       video_id, comment_id, like_count
FROM raw_comments
"""

MERGE_COMMENT_FETCHES = """
SELECT comment_id, row_no, video_id, text, like_count, source_lang, fetched_at,
       min(fetched_at) OVER (PARTITION BY comment_id) AS first_fetched_at
FROM raw_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, row_no DESC) = 1
"""

COLLECTION_COUNTS = """
SELECT coalesce(source_lang, 'all') AS source_lang, count(*) AS n_rows, count(DISTINCT comment_id) AS n_comments,
       count(DISTINCT video_id) AS n_videos
FROM raw_comments GROUP BY ROLLUP (raw_comments.source_lang) HAVING n_rows > 0
"""
