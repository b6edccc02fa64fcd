"""DuckDB SQL fragments shared by the ``*_sql`` modules. Upper-case constants are subqueries."""

_NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"
_LANGUAGE = r"language:[\s\p{Z}]*([\p{L}\p{N}_]+)"


def word_count(column: str) -> str:
    return f"len(regexp_extract_all(coalesce({column}, ''), '{_NON_SPACE}+'))"


def letter_words_sql(column: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({column}, '')), '\p{{L}}+')"


def utc_timestamp_sql(column: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    )
    return f"if(regexp_full_match({column}, '{pattern}'), make_timestamp(epoch_us(try_cast({column} AS timestamptz))), NULL)"


def top_comments_sql(relation: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, row_no)::int AS place
    FROM {relation} WHERE video_id IS NOT NULL QUALIFY place <= 10)"""


def cue_labels_sql(relation: str, text_column: str = "text") -> str:
    """Build a subquery that adds the offline model's labels, computed from the text without a prompt or reply."""
    return f"""(
    WITH subjects AS MATERIALIZED (SELECT *, coalesce({text_column}, '') AS subject FROM {relation}),
    hits AS (
        SELECT * FROM (SELECT DISTINCT subject, unnest({letter_words_sql("subject")}) AS term FROM subjects)
        JOIN cue_terms USING (term)),
    marks AS (
        SELECT subject, list(term ORDER BY term) AS terms, bool_or(marks_ai) AS ai, bool_or(marks_generated) AS made
        FROM hits GROUP BY subject),
    ranked AS (
        SELECT subject, list(topic ORDER BY n DESC, topic)[:3] AS best
        FROM (SELECT subject, topic, count(*) AS n FROM hits WHERE topic IS NOT NULL GROUP BY ALL) GROUP BY subject)
    SELECT subjects.* EXCLUDE (subject), coalesce(terms, []) AS keywords, coalesce(best, []) AS topics,
           coalesce(ai, false) AS is_ai_related, coalesce(made, false) AS is_ai_generated_content
    FROM subjects LEFT JOIN marks USING (subject) LEFT JOIN ranked USING (subject))"""


def verdicts_sql(relation: str) -> str:
    """Build a subquery that adds ``is_spam`` and ``detected_lang``, parsed from each row's ``reply``."""
    return f"""(
    SELECT * EXCLUDE (said),
        said LIKE '%final judgment: spam%' OR said LIKE '%contains a scam%' OR said LIKE '%is an advertisement%'
            OR said LIKE '%spam: yes%' OR (said LIKE '%is spam%' AND said NOT LIKE '%is not spam%')
            OR (said LIKE '%spam%' AND (said LIKE '% yes%' OR said LIKE '%yes,%') AND said NOT LIKE '%not spam%')
            AS is_spam,
        CASE WHEN said LIKE '%english%' THEN 'en'
             WHEN said LIKE '%portuguese%' OR said LIKE '%português%' THEN 'pt'
             WHEN said LIKE '%spanish%' OR said LIKE '%español%' THEN 'es'
             ELSE coalesce(nullif(regexp_extract(said, '{_LANGUAGE}', 1)[:2], ''), 'unknown')
        END AS detected_lang
    FROM (SELECT *, lower(regexp_extract(coalesce(reply, ''), '(?s){_NON_SPACE}.*')) AS said FROM {relation}))"""


LABEL_COLUMNS = "keywords, topics, is_ai_related, is_ai_generated_content"

TOP_ROWS = top_comments_sql("raw_comments")

PENDING_ROWS = f"(SELECT * FROM {TOP_ROWS} WHERE comment_id NOT IN (SELECT comment_id FROM labeled_comments))"

LONG_ROWS = f"(SELECT * FROM raw_comments WHERE {word_count('text')} > 3)"

CLEAN_ROWS = f"""(
    SELECT row_no, source_lang, video_id, comment_id, text, like_count, published_at, detected_lang
    FROM {verdicts_sql(f"{LONG_ROWS} LEFT JOIN screen_replies USING (comment_id)")} WHERE NOT is_spam)"""

LATEST_LABELS = """(
    SELECT * FROM labeled_comments WHERE raw_output IS NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY row_no DESC) = 1)"""

VIDEO_CATALOG = """(
    SELECT video_id, title, channel_title, source_lang, count(*) OVER (PARTITION BY video_id) AS n_listings
    FROM videos WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_lang <> 'pt', row_no) = 1)"""

GUIDE_TOPICS = "(SELECT DISTINCT topic FROM cue_terms WHERE topic IS NOT NULL)"
