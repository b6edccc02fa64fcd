"""Deduplicate boilerplate lines across documents, such as licence notices and menus, using only built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

from commentlens.llm.corpus import select_texts, with_group_aggregates
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.sources.workspace import materialize

MIN_LINE_CHARS = 40


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = MIN_LINE_CHARS
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on newlines. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines are kept
    only in the largest ``doc_id`` that contains it. Other lines keep their content and order.

    Lines are shuffled as 128-bit hashes, counts are partially aggregated before each shuffle, and the join with the
    duplicate keys is salted, so very common lines do not cause skew. The line positions to drop are then joined back
    to each document.

    All rows are preserved. Null or empty text counts as one empty line and is returned as an empty string. Text whose
    lines are all dropped also becomes empty. Runtime is linear in text length. Rows that share a ``doc_id`` count as
    one document, and each is rewritten. Rows with a null ``doc_id`` are not counted, but still have duplicate lines
    removed. Empty input produces empty output. Other columns pass through, except that the two new columns overwrite
    any of the same name.
    """
    lines = materialize(
        _hash_lines(repartition_if_needed(select_texts(docs)), min_chars)
    )
    agg_exprs = ["count(DISTINCT doc_id) AS n_documents", "max(doc_id) AS keeper"]
    drop_positions = (
        with_group_aggregates(
            lines,
            "line_hash",
            "row_key, position",
            agg_exprs,
            f"n_documents >= {min_documents:d}",
        )
        .filter("doc_id IS DISTINCT FROM keeper")
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )
    # Never broadcast drop_positions: common lines occur in a fixed fraction of documents, so it grows with the corpus.
    keyed = docs.select(struct("*").alias("row"), _row_key().alias("row_key"))
    joined = keyed.join(drop_positions.hint("merge"), "row_key", "left")
    split_df = joined.select(
        "row",
        _split_lines("row.text").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    deduped_text = expr(
        "array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\\n')"
    )
    updated_row = (
        col("row")
        .withField("text", deduped_text)
        .withField("n_lines", size("lines").cast("bigint"))
        .withField("n_dropped", size("dropped").cast("bigint"))
    )
    return split_df.select(updated_row.alias("row")).select("row.*")


def trim_repeated_passage(passage: str, min_chars: int = MIN_LINE_CHARS) -> Column:
    """Return what remains after ``drop_repeated_lines`` of a passage that many documents quote inline.

    The first and last lines are kept because they merge with the surrounding text. Short lines are also kept.
    """
    last_index = size(_split_lines(passage)) - 1

    def should_keep(line: Column, index: Column) -> Column:
        return index.isin(0, last_index) | (
            length(btrim(line, lit(whitespace))) < min_chars
        )

    return array_join(F.filter(_split_lines(passage), should_keep), "\n")


def _split_lines(text: str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids. Rows with equal keys drop the same lines."""
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.withColumn("row_key", _row_key()).select(
        "doc_id", "row_key", posexplode(_split_lines("text")).alias("position", "line")
    )
    stripped = btrim("line", lit(whitespace))
    line_hash = md5(translate(stripped, ascii_uppercase, ascii_lowercase))
    return (
        lines.filter(length(stripped) >= min_chars)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )
