"""Normalise English and Portuguese comments for text analysis.

URLs, email addresses, accents, punctuation, standalone numbers, consecutive repeats and stop words are removed in
both languages. English words are then lemmatised. Portuguese is not stemmed and keeps its negations.
"""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sha2,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from commentlens.functions import text as T
from commentlens.functions.literals import sql_in, sql_lookup
from commentlens.operators.partitioning import lookup_join, with_column_no_pushdown
from commentlens.operators.statistics import ecdf
from commentlens.sources.word_lists import StopWords, collect_if_small
from commentlens.sources.workspace import materialize

LANGUAGES = ("en", "pt")
WORD_COUNTS = ("word_count", "word_count_regular", "word_count_delta")

# Portuguese stop words retained because they affect a comment's meaning: negations and the plural "you".
PORTUGUESE_KEPT_WORDS = frozenset(
    {"não", "nao", "nem", "nunca", "jamais", "nada", "vocês", "voces"}
)

CLEAN_UP_STEPS = {
    "links": T.strip_urls,
    "e-mail addresses": T.strip_emails,
    "domains": T.strip_domains,
    "non-ASCII": T.fold_ascii,
    "punctuation": T.strip_punctuation,
    "numbers": T.strip_numbers,
    "repeats": T.collapse_repeats,
}

# Map literal lookups are linear scans in Spark, so larger lemma tables are joined instead.
MAX_INLINE_LEMMAS = 2_000


def normalize_english(
    comments: DataFrame, stop_words: StopWords, lemmas: DataFrame
) -> DataFrame:
    """Add ``normalized_text`` and ``extracted_domains``, treating every ``text`` as English."""
    return normalize(comments, lit("en"), stop_words, lemmas)


def normalize_portuguese(comments: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``normalized_text`` and ``extracted_domains``, treating every ``text`` as Portuguese."""
    return normalize(comments, lit("pt"), stop_words)


def normalize(
    comments: DataFrame,
    language: Column,
    stop_words: StopWords,
    lemmas: DataFrame | None = None,
) -> DataFrame:
    """Normalise each row according to its ``language`` in one pass, dropping languages not in ``LANGUAGES``."""
    is_english = language.isin("en")
    pt_stop_words = {
        T.to_ascii(word) for word in stop_words.get("pt", set()) - PORTUGUESE_KEPT_WORDS
    }
    en_stop_words = stop_words.get("en", set())
    tokens = when(is_english, remove_stop_words("_words", en_stop_words)).otherwise(
        remove_stop_words("_words", pt_stop_words)
    )
    tokenized = _with_cleaned_words(
        comments.filter(language.isin(*LANGUAGES))
    ).withColumn("_words", tokens)
    if lemmas is not None:
        tokenized = lemmatize(tokenized, "_words", lemmas, where=is_english)
    normalized = with_column_no_pushdown(
        tokenized, "normalized_text", array_join("_words", " ")
    )
    return normalized.select(*comments.columns, "normalized_text", "extracted_domains")


def _with_cleaned_words(comments: DataFrame) -> DataFrame:
    """Extract domains, then clean and tokenise the text. Expensive regexes run only on text that could match."""
    lowercased = with_column_no_pushdown(comments, "_text", T.lowercase("text"))
    without_urls = lowercased.withColumns(
        {
            "extracted_domains": T.extract_domains("_text"),
            "_text": T.strip_urls("_text"),
        }
    )
    clean_text = coalesce(
        when(T.may_contain_domain("_text"), T.strip_domains(T.strip_emails("_text"))),
        "_text",
    )
    return without_urls.withColumn("_words", T.normalize_ascii_words(clean_text)).drop(
        "_text"
    )


def measure_step_effects(comments: DataFrame) -> DataFrame:
    """Count the comments changed and characters removed by each successive clean-up step, per source language.

    This measures the data lost to normalisation, such as text written in unsupported scripts.
    """
    texts = with_column_no_pushdown(comments, "text_0", T.lowercase("text"))
    metric_exprs = []
    for step_no, (name, step_fn) in enumerate(CLEAN_UP_STEPS.items(), 1):
        input_col = f"text_{step_no - 1}"
        output_col = f"text_{step_no}"
        texts = with_column_no_pushdown(texts, output_col, step_fn(input_col))
        metric_exprs.append(
            f"""struct({step_no} AS step_no, '{name}' AS step, count(*) AS n_comments,
                       count_if({output_col} <> {input_col}) AS n_changed,
                       sum(length({input_col}) - length({output_col})) AS chars_removed)"""
        )
    totals = texts.groupBy("source_lang").agg(
        expr(f"array({', '.join(metric_exprs)}) AS effects")
    )
    return totals.select("source_lang", inline("effects"))


def remove_stop_words(words_col: str, stop_words: Set[str]) -> Column:
    """Remove stop words from the array column ``words_col``, preserving order and duplicates."""
    return expr(f"filter({words_col}, word -> NOT {sql_in('word', stop_words)})")


def lemmatize(
    rows: DataFrame, words_col: str, lemmas: DataFrame, where: Column
) -> DataFrame:
    """Replace each known ``form`` in ``words_col`` with its ``lemma``, non-recursively, in rows matching ``where``."""
    entries = collect_if_small(lemmas, MAX_INLINE_LEMMAS)
    if entries is None:
        return _lemmatize_by_join(rows, words_col, lemmas, where)
    lemma_by_form = {entry.form: entry.lemma for entry in entries}
    lemma_sql = f"if({sql_in('word', lemma_by_form)}, {sql_lookup('word', lemma_by_form)}, word)"
    return rows.withColumn(
        words_col,
        coalesce(
            when(where, expr(f"transform({words_col}, word -> {lemma_sql})")), words_col
        ),
    )


def _lemmatize_by_join(
    rows: DataFrame, words_col: str, lemmas: DataFrame, where: Column
) -> DataFrame:
    """Lemmatise by building a small form-to-lemma map for each distinct text and joining it back to the rows."""
    hashed = materialize(
        rows.withColumn("_digest", when(where, sha2(array_join(words_col, " "), 256)))
    )
    lemma_maps = (
        hashed.filter("_digest IS NOT NULL")
        .select("_digest", explode(words_col).alias("form"))
        .transform(lookup_join, lemmas, "form", "_digest", "inner")
        .groupBy("_digest")
        .agg(map_from_entries(collect_set(struct("form", "lemma"))).alias("_lemmas"))
    )
    lemmatized_words = transform(
        words_col, lambda word: coalesce(try_element_at("_lemmas", word), word)
    )
    joined = lookup_join(hashed, lemma_maps, "_digest", spark_partition_id())
    return joined.withColumn(words_col, lemmatized_words).select(*rows.columns)


def with_word_counts(normalized: DataFrame) -> DataFrame:
    """Add the word counts before and after normalisation, and their difference."""
    counts = {
        "word_count": T.word_count("normalized_text"),
        "word_count_regular": T.word_count("text"),
    }
    return normalized.withColumns(counts).selectExpr(
        "*", "word_count_regular - word_count AS word_count_delta"
    )


def length_distribution(word_counts: DataFrame) -> DataFrame:
    """Compute the cumulative distribution of ``word_count`` per language.

    ``in_lower_view`` and ``in_upper_view`` flag the points charted for the shorter and longer half of the comments.
    """
    return ecdf(word_counts, "source_lang", "word_count").selectExpr(
        "source_lang",
        "word_count",
        "n_rows AS n_comments",
        "cum_share",
        "word_count <= 100 AND cum_share <= 0.5D AS in_lower_view",
        "word_count <= 250 AND cum_share >= 0.51D AS in_upper_view",
    )
