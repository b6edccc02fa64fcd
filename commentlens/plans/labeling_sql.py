"""DuckDB SQL equivalents of the labelling queries."""

from commentlens.plans.common_sql import (
    CLEAN_ROWS,
    GUIDE_TOPICS,
    LABEL_COLUMNS,
    LONG_ROWS,
    PENDING_ROWS,
    TOP_ROWS,
    cue_labels_sql,
    letter_words_sql,
    top_comments_sql,
)

TOP_COMMENTS_PER_VIDEO = (
    f"SELECT video_id, place, row_no, comment_id, text, like_count FROM {TOP_ROWS}"
)

PENDING_COMMENTS = (
    f"SELECT row_no, comment_id, video_id, place, like_count FROM {PENDING_ROWS}"
)

BATCH_PROMPTS = f"""
WITH queue AS (SELECT *, row_number() OVER (ORDER BY video_id, place) - 1 AS n FROM {PENDING_ROWS})
SELECT n // 5 + 1 AS batch_no, n // 500 + 1 AS save_no, list(comment_id ORDER BY n) AS comment_ids,
       'Comments:' || string_agg(concat(chr(10), n % 5 + 1, '. "', text, '"'), '' ORDER BY n) AS user_message
FROM queue GROUP BY batch_no, save_no
"""

CLASSIFY_TOP_COMMENTS = f"""
SELECT row_no, comment_id, video_id, text, like_count, published_at, {LABEL_COLUMNS}, NULL::varchar AS raw_output
FROM {cue_labels_sql(TOP_ROWS)}
"""

CLASSIFY_RESUME = f"""
SELECT comment_id, video_id, text, like_count, {LABEL_COLUMNS}, raw_output, false AS is_new FROM labeled_comments
UNION ALL
SELECT comment_id, video_id, text, like_count, {LABEL_COLUMNS}, NULL, true FROM {cue_labels_sql(PENDING_ROWS)}
"""

_FAILED_ROWS = f"(SELECT * EXCLUDE ({LABEL_COLUMNS}) FROM labeled_comments WHERE raw_output IS NOT NULL)"

RETRY_FAILED_LABELS = f"""
SELECT row_no, comment_id, video_id, text, like_count, published_at, {LABEL_COLUMNS}, NULL::varchar AS raw_output
FROM (FROM labeled_comments WHERE raw_output IS NULL UNION ALL BY NAME FROM {cue_labels_sql(_FAILED_ROWS)})
"""

CLASSIFY_TRIAL_RUN = f"""
SELECT row_no, comment_id, video_id, like_count, {LABEL_COLUMNS}
FROM {cue_labels_sql(top_comments_sql("(SELECT * FROM raw_comments ORDER BY row_no LIMIT 1000)"))}
"""

CLASSIFY_COMMENT_GROUPS = f"""
WITH hits AS (
    SELECT * FROM (SELECT DISTINCT video_id, row_no, unnest({letter_words_sql("text")}) AS term FROM {TOP_ROWS})
    JOIN cue_terms USING (term)),
terms AS (
    SELECT video_id, list(term ORDER BY n DESC, term)[:10] AS best_terms, bool_or(marks_ai) AS ai,
           bool_or(marks_generated) AS made
    FROM (SELECT video_id, term, marks_ai, marks_generated, count(*) AS n FROM hits GROUP BY ALL) GROUP BY video_id),
themes AS (
    SELECT video_id, list(group_topic ORDER BY n DESC, group_topic)[:3] AS best_topics
    FROM (SELECT video_id, group_topic, count(*) AS n FROM hits WHERE group_topic IS NOT NULL GROUP BY ALL)
    GROUP BY video_id)
SELECT video_id, n_comments, coalesce(best_terms, []) AS keywords, coalesce(best_topics, []) AS topics,
       coalesce(ai, false) AS is_ai_related, coalesce(made, false) AS is_ai_generated_content
FROM (SELECT video_id, count(*)::int AS n_comments FROM {TOP_ROWS} GROUP BY video_id)
LEFT JOIN terms USING (video_id) LEFT JOIN themes USING (video_id)
"""

CLASSIFY_TRANSCRIPTS = f"SELECT video_id, title, {LABEL_COLUMNS} FROM {cue_labels_sql('transcripts', 'transcript')}"

TOP_COMMENT_TOPICS = f"""
WITH mentions AS (SELECT video_id, unnest(topics) AS topic FROM {cue_labels_sql(top_comments_sql(LONG_ROWS))}),
leaders AS (
    SELECT video_id, first(topic ORDER BY n DESC, topic) AS leader
    FROM (SELECT video_id, topic, count(*) AS n FROM mentions GROUP BY ALL) GROUP BY video_id)
SELECT topic, count(*) AS n_comments, count(DISTINCT video_id) AS n_videos,
       count(DISTINCT video_id) FILTER (topic = leader) AS n_videos_led
FROM mentions JOIN leaders USING (video_id) GROUP BY topic
"""

LABEL_COVERAGE = f"""
WITH best AS {TOP_ROWS},
chosen AS (
    SELECT video_id, count(*) AS n, count(*) FILTER (comment_id IN (SELECT comment_id FROM labeled_comments)) AS done
    FROM best GROUP BY video_id),
saved AS (
    SELECT video_id, count(*) AS n, count(*) FILTER (is_top IS NULL) AS stale, count(*) FILTER (is_failed) AS failed
    FROM (SELECT video_id, comment_id, bool_and(raw_output IS NOT NULL) AS is_failed FROM labeled_comments GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT video_id, comment_id, true AS is_top FROM best) USING (video_id, comment_id)
    GROUP BY video_id)
SELECT video_id, coalesce(chosen.n, 0) AS n_top, coalesce(done, 0) AS n_done, n_top - n_done AS n_pending,
       coalesce(saved.n, 0) AS n_saved, coalesce(stale, 0) AS n_stale, coalesce(failed, 0) AS n_failed
FROM chosen FULL JOIN saved USING (video_id)
"""

INFERENCE_BUDGET = f"""
SELECT stage, n_texts, n_prompts, coalesce(n_chars, 0)::bigint AS n_chars
FROM (
    SELECT 'screen', count(*), count(*), sum(least(length(text), 400)) FROM {LONG_ROWS}
    UNION ALL SELECT 'group', count(*), count(DISTINCT video_id), sum(length(text)) FROM {TOP_ROWS}
    UNION ALL SELECT 'classify', count(*), (count(*) + 4) // 5, sum(length(text)) FROM {PENDING_ROWS}
    UNION ALL SELECT 'transcript', count(*), count(*), sum(length(transcript)) FROM transcripts
) AS stages(stage, n_texts, n_prompts, n_chars)
"""

_REFETCHED_ROWS = """(
    SELECT saved.* REPLACE (if(now.row_no IS NULL, saved.text, now.text) AS text,
                            if(now.row_no IS NULL, saved.like_count, now.like_count) AS like_count),
           CASE WHEN now.row_no IS NULL THEN 'gone' WHEN now.text IS DISTINCT FROM saved.text THEN 'relabeled'
                ELSE 'kept' END AS outcome
    FROM labeled_comments saved LEFT JOIN (
        SELECT * FROM raw_comments
        QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, row_no DESC) = 1
    ) now USING (comment_id))"""

_EDITED_ROWS = f"(SELECT * EXCLUDE ({LABEL_COLUMNS}, raw_output) FROM {_REFETCHED_ROWS} WHERE outcome = 'relabeled')"

REFRESH_SAVED_LABELS = f"""
SELECT row_no, comment_id, video_id, text, like_count, {LABEL_COLUMNS}, raw_output, outcome
FROM (FROM {_REFETCHED_ROWS} WHERE outcome <> 'relabeled' UNION ALL BY NAME FROM {cue_labels_sql(_EDITED_ROWS)})
"""

TOP_COMMENT_BIAS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, row_no) <= 10 AS is_top
    FROM {cue_labels_sql(CLEAN_ROWS)} WHERE video_id IS NOT NULL),
names(kind, label_name) AS (
    VALUES ('flag', 'is_ai_related'), ('flag', 'is_ai_generated_content') UNION ALL SELECT 'topic', topic FROM {GUIDE_TOPICS}),
judged AS (
    SELECT *, CASE WHEN kind = 'topic' THEN list_contains(topics, label_name)
                   WHEN label_name = 'is_ai_related' THEN is_ai_related ELSE is_ai_generated_content END AS applies
    FROM ranked, names)
SELECT source_lang, kind, label_name, count(*) AS n_all, count(*) FILTER (is_top) AS n_top,
       count(*) FILTER (applies) AS n_all_with, count(*) FILTER (applies AND is_top) AS n_top_with,
       n_all_with / n_all AS all_share, n_top_with / nullif(n_top, 0) AS top_share,
       top_share / nullif(all_share, 0) AS share_ratio
FROM judged GROUP BY source_lang, kind, label_name
"""
