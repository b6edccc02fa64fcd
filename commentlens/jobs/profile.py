"""Profile one language's corpus: filter by detected language, normalise the text and compute length statistics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from commentlens.models.base import LanguageDetector
from commentlens.models.detectors import StopWordDetector
from commentlens.operators.frequencies import retention_stats
from commentlens.operators.language import MATCHES_SOURCE_LANGUAGE
from commentlens.operators.normalization import (
    LANGUAGES,
    WORD_COUNTS,
    length_distribution,
    normalize,
    with_word_counts,
)
from commentlens.operators.statistics import QUARTILES, describe_numeric
from commentlens.sources.tables import replace_tables
from commentlens.sources.word_lists import StopWords
from commentlens.sources.workspace import materialize

_STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


class Profile(NamedTuple):
    """The output tables of a profiling run."""

    retention: DataFrame
    comments: DataFrame
    length_distribution: DataFrame
    summary: DataFrame


def profile_corpus(
    comments: DataFrame,
    lang: str,
    output: str,
    stop_words: StopWords,
    lemmas: DataFrame | None = None,
    detector: LanguageDetector | None = None,
    whole_numbers: bool = False,
) -> Profile:
    """Profile the ``comments`` whose ``source_lang`` is ``lang``, and write the four tables under ``output``.

    If ``whole_numbers`` is set, the summary statistics are truncated toward zero.
    """
    if lang not in LANGUAGES:
        raise ValueError(
            f"Cannot normalise {lang!r}; the languages are {', '.join(LANGUAGES)}."
        )
    corpus = comments.filter(col("source_lang") == lang)
    detected = materialize((detector or StopWordDetector(stop_words)).detect(corpus))
    normalized = normalize(
        detected.filter(MATCHES_SOURCE_LANGUAGE), lit(lang), stop_words, lemmas
    )
    saved_tables = replace_tables(
        {
            "comments": with_word_counts(normalized),
            "retention": retention_stats(detected, expr(MATCHES_SOURCE_LANGUAGE)),
        },
        output,
    )
    counts = saved_tables["retention"].first()
    summary = describe_numeric(saved_tables["comments"], WORD_COUNTS).selectExpr(
        "measure",
        f"{counts.n_total}L AS n_loaded",
        f"{counts.n_kept}L AS n_kept",
        *(
            f"{_truncate_statistic(name)} AS {name}" if whole_numbers else name
            for name in _STATISTICS
        ),
    )
    stats_tables = {
        "length_distribution": length_distribution(saved_tables["comments"]),
        "summary": summary,
    }
    return Profile(**saved_tables, **replace_tables(stats_tables, output))


def _truncate_statistic(statistic: str) -> str:
    """Build SQL that truncates a statistic, rounding first so floating-point error cannot turn an exact 3 into 2."""
    return f"bigint(round({statistic}, 12))"
