"""Collect word lists that are small enough to embed as literals in a query plan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Set

from pyspark.sql import DataFrame, Row

MAX_ENTRIES = 50_000

StopWords = Mapping[str, Set[str]]


def collect_if_small(word_list: DataFrame, max_entries: int) -> list[Row] | None:
    """Collect all rows to the driver, or return ``None`` if there are more than ``max_entries``."""
    rows = word_list.take(max_entries + 1)
    return rows if len(rows) <= max_entries else None


def collect_word_list(word_list: DataFrame, name: str) -> list[Row]:
    """Collect a curated word list, raising ``ValueError`` instead of truncating if it exceeds ``MAX_ENTRIES``."""
    rows = collect_if_small(word_list, MAX_ENTRIES)
    if rows is None:
        raise ValueError(
            f"The {name} list has more than {MAX_ENTRIES:,} entries; is it the right table?"
        )
    return rows


def collect_stop_words(stop_words: DataFrame) -> StopWords:
    """Collect stop words by language from a DataFrame with ``lang`` and ``word`` columns."""
    words_by_lang = defaultdict(set)
    for row in collect_word_list(stop_words, "stop word"):
        words_by_lang[row.lang].add(row.word)
    return dict(words_by_lang)


def union_stop_words(stop_words: StopWords) -> set[str]:
    return set().union(*stop_words.values())


def collect_guide_topics(cue_terms: DataFrame, column: str = "topic") -> list[str]:
    """Return the distinct non-null topics in ``cue_terms``, sorted."""
    return sorted(
        {row[column] for row in collect_word_list(cue_terms, "cue term")} - {None}
    )
