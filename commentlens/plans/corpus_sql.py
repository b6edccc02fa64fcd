"""DuckDB reference SQL for the text queries. Normalisation is omitted as DuckDB regexes cannot collapse repeats."""

from commentlens.plans.common_sql import letter_words_sql, verdicts_sql, word_count

DETECT_LANGUAGE = f"""
WITH scores AS (
    SELECT row_no, lang, count(*) AS score
    FROM (SELECT row_no, unnest({letter_words_sql("text")}) AS word FROM raw_comments)
    JOIN (SELECT DISTINCT * FROM stop_words) USING (word) GROUP BY ALL),
best AS (SELECT row_no, first(lang ORDER BY score DESC, lang) AS lang FROM scores GROUP BY row_no)
SELECT row_no, comment_id, if({word_count("text")} > 0, coalesce(lang, 'und'), NULL) AS detected_language
FROM raw_comments LEFT JOIN best USING (row_no)
"""

LANGUAGE_RETENTION = f"""
SELECT source_lang, count(*) AS n_total, count(*) FILTER (detected_language = source_lang) AS n_kept,
       n_total - n_kept AS n_dropped, n_kept / n_total AS kept_share
FROM raw_comments JOIN ({DETECT_LANGUAGE}) USING (row_no) GROUP BY source_lang
"""

LANGUAGE_AGREEMENT = f"""
SELECT source_lang, detected_lang AS model_lang, coalesce(detected_language, 'und') AS text_lang, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source_lang) AS share_of_source
FROM raw_comments JOIN ({DETECT_LANGUAGE}) USING (row_no, comment_id)
JOIN {verdicts_sql("screen_replies")} USING (comment_id) GROUP BY source_lang, model_lang, text_lang
"""

DISTINCTIVE_VIDEO_TERMS = f"""
WITH uses AS (
    SELECT video_id, term, count(*) AS n_uses, count(*) OVER (PARTITION BY term) AS n_videos
    FROM (SELECT video_id, unnest({letter_words_sql("text")}) AS term FROM raw_comments WHERE video_id IS NOT NULL)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY video_id, term),
scored AS (SELECT *, n_uses * ln((SELECT count(DISTINCT video_id) FROM uses) / n_videos) AS score FROM uses)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY round(score, 9) DESC, term)::int AS place,
       term, n_uses, n_videos, score
FROM scored QUALIFY place <= 10
"""
