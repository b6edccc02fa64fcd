"""DuckDB SQL equivalents of the queries over saved comment labels."""

from commentlens.plans.common_sql import (
    VIDEO_CATALOG,
    LATEST_LABELS,
    GUIDE_TOPICS,
    cue_labels_sql,
    letter_words_sql,
    utc_timestamp_sql,
)

_MENTIONS = f"(SELECT *, unnest(list_distinct(topics)) AS topic FROM {LATEST_LABELS})"
_MONTH = f"date_trunc('month', {utc_timestamp_sql('published_at')})"

TOPIC_MONTHLY_TREND = f"""
WITH totals AS (SELECT {_MONTH} AS first_day, count(*) AS n FROM {LATEST_LABELS} GROUP BY ALL),
counts AS (SELECT {_MONTH} AS first_day, topic, count(*) AS n FROM {_MENTIONS} GROUP BY ALL)
SELECT strftime(counts.first_day, '%Y-%m') AS year_month, counts.topic, counts.n AS n_comments,
       counts.n / totals.n AS topic_share, coalesce(last_count.n, 0) / last_total.n AS previous_share
FROM counts JOIN totals ON totals.first_day = counts.first_day
LEFT JOIN totals AS last_total ON last_total.first_day = counts.first_day - INTERVAL 1 MONTH
LEFT JOIN counts AS last_count ON last_count.first_day = last_total.first_day AND last_count.topic = counts.topic
"""

TOPIC_LANGUAGE_CONTRAST = f"""
WITH used AS (SELECT * FROM {LATEST_LABELS} WHERE is_ai_related AND detected_lang IN ('pt', 'en')),
counts AS (
    SELECT topic, count(*) FILTER (detected_lang = 'pt') AS n_pt, count(*) FILTER (detected_lang = 'en') AS n_en,
           (SELECT nullif(count(*), 0) FROM used WHERE detected_lang = 'pt') AS a,
           (SELECT nullif(count(*), 0) FROM used WHERE detected_lang = 'en') AS b
    FROM (SELECT detected_lang, unnest(list_distinct(topics)) AS topic FROM used) GROUP BY topic)
SELECT topic, n_pt, n_en, n_pt / a AS share_pt, n_en / b AS share_en,
       (share_pt - share_en) / nullif(sqrt(p * (1 - p) * (1 / a + 1 / b)), 0) AS z_score
FROM (SELECT *, (n_pt + n_en) / (a + b) AS p FROM counts)
"""

TOPIC_COOCCURRENCE = f"""
WITH mentions AS (SELECT comment_id, topic, count(*) OVER (PARTITION BY topic) AS n FROM {_MENTIONS})
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM {LATEST_LABELS}) / (a.n * b.n) AS lift
FROM mentions AS a JOIN mentions AS b USING (comment_id) WHERE a.topic < b.topic GROUP BY a.topic, b.topic, a.n, b.n
"""

KEYWORDS_PER_TOPIC = f"""
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, keyword)::int AS place, keyword,
       count(*) AS n_comments
FROM (SELECT DISTINCT comment_id, topic, lower(unnest(keywords)) AS keyword FROM {_MENTIONS})
WHERE keyword IS NOT NULL GROUP BY topic, keyword QUALIFY place <= 20
"""

TOPIC_ENGAGEMENT = f"""
SELECT topic, count(*) AS n_comments, count(likes) AS n_rated, coalesce(sum(likes), 0)::bigint AS total_likes,
       avg(likes) AS mean_likes, quantile_cont(likes::double, 0.5) AS median_likes,
       quantile_cont(likes::double, 0.9) AS p90_likes
FROM (SELECT topic, if(like_count >= 0, like_count, NULL) AS likes FROM {_MENTIONS}) GROUP BY topic
"""

CHANNEL_LABEL_SUMMARY = f"""
WITH used AS (SELECT * FROM {LATEST_LABELS} LEFT JOIN {VIDEO_CATALOG} USING (video_id)),
mentions AS (SELECT channel_title AS channel, unnest(list_distinct(topics)) AS topic FROM used),
leaders AS (
    SELECT channel, first(topic ORDER BY n DESC, topic) AS top_topic
    FROM (SELECT channel, topic, count(*) AS n FROM mentions GROUP BY ALL) GROUP BY channel)
SELECT channel_title, count(DISTINCT video_id) AS n_videos, count(*) AS n_comments,
       avg(is_ai_related::int) AS ai_share, avg(is_ai_generated_content::int) AS generated_share, top_topic
FROM used LEFT JOIN leaders ON channel IS NOT DISTINCT FROM channel_title GROUP BY channel_title, top_topic
"""

VIDEO_COMMENT_AGREEMENT = f"""
WITH judged AS (
    SELECT video_id, bool_or(is_ai_related) AS video_is_ai FROM scored_videos WHERE is_ai_related IS NOT NULL
    GROUP BY video_id)
SELECT video_id, video_is_ai, count(*) AS n_comments, count(*) FILTER (is_ai_related) AS n_ai_comments,
       n_ai_comments > n_comments / 2 AS audience_is_ai, audience_is_ai = video_is_ai AS agrees
FROM {LATEST_LABELS} JOIN judged USING (video_id) WHERE is_ai_related IS NOT NULL GROUP BY video_id, video_is_ai
"""

_SAVED_LABELS = f"""(
    SELECT text, topics AS old_topics, is_ai_related AS old_ai, is_ai_generated_content AS old_made
    FROM {LATEST_LABELS})"""

LABEL_MODEL_AGREEMENT = f"""
WITH sides AS {cue_labels_sql(_SAVED_LABELS)},
judgements(label_name, was_given, is_given) AS (
    SELECT 'is_ai_related', old_ai, is_ai_related FROM sides
    UNION ALL SELECT 'is_ai_generated_content', old_made, is_ai_generated_content FROM sides
    UNION ALL SELECT topic, list_contains(old_topics, topic), list_contains(topics, topic)
              FROM (SELECT *, unnest((SELECT list(topic) FROM {GUIDE_TOPICS})) AS topic FROM sides)),
counts AS (
    SELECT kind, label_name, count(*) FILTER (was_given AND is_given) AS n_both,
           count(*) FILTER (was_given AND NOT is_given) AS n_saved_only,
           count(*) FILTER (NOT was_given AND is_given) AS n_new_only,
           count(*) FILTER (NOT was_given AND NOT is_given) AS n_neither, nullif(count(was_given), 0) AS n,
           ((n_both + n_saved_only) * (n_both + n_new_only) + (n_neither + n_saved_only) * (n_neither + n_new_only))
               / (n * n) AS chance
    FROM (SELECT 'flag' AS kind, unnest(['is_ai_related', 'is_ai_generated_content']) AS label_name
          UNION ALL SELECT 'topic', topic FROM {GUIDE_TOPICS})
    LEFT JOIN judgements USING (label_name) GROUP BY kind, label_name)
SELECT * EXCLUDE (n, chance), n_both / nullif(n_both + n_new_only, 0) AS new_precision,
       n_both / nullif(n_both + n_saved_only, 0) AS new_recall,
       ((n_both + n_neither) / n - chance) / nullif(1 - chance, 0) AS kappa
FROM counts
"""

LABEL_CONSISTENCY = """
WITH runs AS (
    SELECT comment_id, text, unnest(['keywords', 'topics', 'is_ai_related', 'is_ai_generated_content']) AS label_name,
           unnest([list_sort(list_distinct([lower(keyword) FOR keyword IN coalesce(keywords, [])])),
                   list_sort(list_distinct(coalesce(topics, []))), [(is_ai_related IS TRUE)::varchar],
                   [(is_ai_generated_content IS TRUE)::varchar]]) AS given
    FROM labeled_comments WHERE raw_output IS NULL),
relabelled AS (
    SELECT label_name, count(DISTINCT given) AS n FROM runs GROUP BY label_name, comment_id, text HAVING count(*) > 1)
SELECT label_name, count(n) AS n_comments, count(*) FILTER (n = 1) AS n_same, avg((n = 1)::int) AS same_share
FROM (SELECT unnest(['keywords', 'topics', 'is_ai_related', 'is_ai_generated_content']) AS label_name)
LEFT JOIN relabelled USING (label_name) GROUP BY label_name
"""

CONFIDENCE_CALIBRATION = f"""
WITH audiences AS (SELECT video_id, avg(is_ai_related::int) > 0.5 AS is_ai FROM {LATEST_LABELS} GROUP BY video_id)
SELECT least(floor(conf_classification * 20), 19) / 20 AS lower_edge, count(*) AS n_judgements,
       avg((is_ai_related = is_ai)::int) AS agreement_share
FROM scored_videos JOIN audiences USING (video_id)
WHERE (is_ai_related = is_ai) IS NOT NULL AND isfinite(conf_classification) AND conf_classification BETWEEN 0 AND 1
GROUP BY lower_edge
"""

SUGGEST_CUE_TERMS = f"""
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n_comments
    FROM (SELECT topics, unnest(list_distinct({letter_words_sql("text")})) AS term FROM {LATEST_LABELS})
    WHERE term NOT IN (SELECT term FROM cue_terms UNION SELECT word FROM stop_words))
SELECT topic, term, n_comments, count(*) AS n_with_topic, count(*) / n_comments AS topic_share
FROM (SELECT *, unnest(list_distinct(topics)) AS topic FROM words) WHERE topic IN {GUIDE_TOPICS}
GROUP BY topic, term, n_comments HAVING n_with_topic >= 3 AND topic_share > 0.5
"""

VALIDATE_LABELS = f"""
WITH strays AS (
    SELECT row_no, list(DISTINCT topic ORDER BY topic) AS stray_topics
    FROM (SELECT row_no, unnest(topics) AS topic FROM labeled_comments WHERE raw_output IS NULL)
    WHERE topic IS NOT NULL AND topic NOT IN {GUIDE_TOPICS} GROUP BY row_no),
checked AS (
    SELECT *, if(raw_output IS NOT NULL, ['failed'], [
        if(keywords IS NULL OR topics IS NULL OR is_ai_related IS NULL OR is_ai_generated_content IS NULL
           OR list_count(keywords) < len(keywords) OR list_count(topics) < len(topics), 'null_value', NULL),
        if(len(topics) = 0 OR len(topics) > 3, 'topic_count', NULL),
        if(stray_topics IS NOT NULL, 'unknown_topic', NULL),
        if(list_unique(topics) < list_count(topics), 'repeated_topic', NULL)]) AS findings
    FROM labeled_comments LEFT JOIN strays USING (row_no))
SELECT row_no, comment_id, [finding FOR finding IN findings IF finding IS NOT NULL] AS problems,
       coalesce(stray_topics, []) AS unknown_topics
FROM checked WHERE list_count(findings) > 0
"""
