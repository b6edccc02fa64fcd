"""Term statistics: corpus vocabulary, distinctive terms per video or topic, and frequent bigrams."""

from __future__ import annotations

from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    ln,
    sort_array,
)

from commentlens.functions.lists import distinct_entries
from commentlens.functions.literals import sql_array, sql_in
from commentlens.functions.text import letter_words, split_words
from commentlens.operators.partitioning import (
    lookup_join,
    materialize_if_large,
    repartition_if_needed,
    repartition_for_expansion,
    with_column_no_pushdown,
)
from commentlens.operators.selection import top_k_per_group
from commentlens.operators.sketches import frequent_items
from commentlens.sources.workspace import materialize

# Counting distinct videos keeps one entry per (video, term), about this many times the comments' stored size.
_TERM_EXPANSION_FACTOR = 16


def corpus_vocabulary(normalized: DataFrame) -> DataFrame:
    """Count the occurrences, rows and distinct videos for each term in ``normalized_text``, per language."""
    texts = repartition_for_expansion(
        normalized.select("source_lang", "video_id", "normalized_text"),
        _TERM_EXPANSION_FACTOR,
    )
    return (
        with_column_no_pushdown(
            texts, "terms", sort_array(split_words("normalized_text"))
        )
        .selectExpr("*", "posexplode(terms) AS (index, term)")
        .selectExpr("*", "NOT term <=> get(terms, index - 1) AS is_first_use")
        .groupBy("source_lang", "term")
        .agg(
            expr("count(*) AS n_uses"),
            expr("count_if(is_first_use) AS n_rows"),
            expr("count(DISTINCT video_id) AS n_videos"),
        )
    )


def distinctive_terms(
    comments: DataFrame, excluded_words: Set[str], n: int = 10
) -> DataFrame:
    """Return the top ``n`` terms per video by TF-IDF, treating each video's comments as one document."""
    words = _explode_words(
        comments.filter("video_id IS NOT NULL"), letter_words("text"), excluded_words
    )
    term_freq = materialize(
        words.groupBy("video_id", "term").agg(count("*").alias("n_uses"))
    )
    doc_freq = materialize_if_large(
        term_freq.groupBy("term").agg(count("*").alias("n_videos"))
    )
    total_videos = term_freq.select(count_distinct("video_id")).scalar()
    scored = lookup_join(term_freq, doc_freq, "term", "video_id", "inner").withColumn(
        "score", col("n_uses") * ln(total_videos / col("n_videos"))
    )
    # Rank on scores rounded to nine decimals so floating-point error in the logarithm does not break ties.
    ranked = top_k_per_group(
        scored, "video_id", [desc(expr("rint(score * 1e9)")), "term"], n
    )
    return ranked.select("video_id", "place", "term", "n_uses", "n_videos", "score")


def suggest_cue_terms(
    comments: DataFrame,
    allowed_topics: Sequence[str],
    excluded_words: Set[str],
    min_comments: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Find words that occur mostly in comments labelled with a given allowed topic, skipping ``excluded_words``."""
    known_topics = array_intersect(
        distinct_entries("topics"), expr(sql_array(allowed_topics))
    )
    # Append a null topic to also get the total number of comments containing each word.
    with_topics = comments.select(
        "text", array_append(known_topics, lit(None).cast("string")).alias("topics")
    )
    return (
        _explode_words(
            with_topics, array_distinct(letter_words("text")), excluded_words
        )
        .select("term", explode("topics").alias("topic"))
        .groupBy("term", "topic")
        .agg(count("*").alias("n_with_topic"))
        .selectExpr(
            "topic",
            "term",
            "max(n_with_topic) OVER (PARTITION BY term) AS n_comments",
            "n_with_topic",
        )
        .selectExpr("*", "n_with_topic / n_comments AS topic_share")
        .filter(
            f"topic IS NOT NULL AND n_with_topic >= {min_comments:d} AND topic_share > {min_share!r}D"
        )
    )


def frequent_phrases(
    comments: DataFrame, excluded_words: Set[str], min_support: float = 0.002
) -> DataFrame:
    """Find frequent bigrams per language, skipping any that contain an excluded word. See ``frequent_items``."""
    bigrams = (
        with_column_no_pushdown(
            repartition_if_needed(comments), "words", letter_words("text")
        )
        .selectExpr("*", "posexplode(words) AS (index, word)")
        .selectExpr("source_lang", "word", "get(words, index + 1) AS next_word")
        .filter(
            f"next_word IS NOT NULL AND NOT {sql_in('word', excluded_words)} AND NOT {sql_in('next_word', excluded_words)}"
        )
        .selectExpr("source_lang", "concat(word, ' ', next_word) AS phrase")
    )
    return frequent_items(bigrams, "source_lang", "phrase", min_support)


def _explode_words(
    comments: DataFrame, words: Column, excluded_words: Set[str]
) -> DataFrame:
    return (
        repartition_if_needed(comments)
        .withColumn("term", explode(words))
        .filter(f"NOT {sql_in('term', excluded_words)}")
    )
