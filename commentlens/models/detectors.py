"""Language detectors. All use the raw text, treat line breaks as spaces, and return null for blank text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, when

from commentlens.functions.literals import sql_in, sql_string
from commentlens.functions.prompts import on_one_line
from commentlens.functions.text import has_content, letter_words
from commentlens.models.hosted import loaded
from commentlens.operators.partitioning import (
    repartition_if_needed,
    with_column_no_pushdown,
)
from commentlens.sources.word_lists import StopWords, union_stop_words
from commentlens.sources.workspace import distribute_library

UNDETERMINED = "und"

# The stop word lists that ship with Spark ML, keyed by ISO 639-1 code.
BUNDLED_LANGUAGES = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}


@dataclass(frozen=True)
class StopWordDetector:
    """Picks the language with the most stop word matches, or ``und`` if none match. Ties break alphabetically by code."""

    stop_words: StopWords
    name: str = "stop-words"

    @classmethod
    def bundled(cls) -> StopWordDetector:
        """Create a detector from Spark's built-in stop word lists. Requires an active SparkSession."""
        stop_words = {
            code: set(StopWordsRemover.loadDefaultStopWords(name))
            for code, name in BUNDLED_LANGUAGES.items()
        }
        return cls(stop_words, "bundled-stop-words")

    def detect(self, df: DataFrame) -> DataFrame:
        score_exprs = [
            f"struct(-size(filter(_hits, word -> {sql_in('word', words)})) AS rank, {sql_string(lang)} AS lang)"
            for lang, words in self.stop_words.items()
        ]
        best_language_sql = (
            f"array_min(array({', '.join(score_exprs)})).lang"
            if score_exprs
            else "NULL"
        )
        language = when(
            has_content("text"),
            expr(f"if(size(_hits) = 0, '{UNDETERMINED}', {best_language_sql})"),
        )
        hits = expr(
            f"filter(_hits, word -> {sql_in('word', union_stop_words(self.stop_words))})"
        )
        hits_df = (
            repartition_if_needed(df)
            .withColumn("_hits", letter_words("text"))
            .withColumn("_hits", hits)
        )
        return with_column_no_pushdown(hits_df, "detected_language", language).drop(
            "_hits"
        )


Identify = Callable[[list[str]], Sequence[str]]


class Identifier(Protocol):
    """Loader for a pretrained detector. It is serialized to the executors, so a frozen dataclass works well."""

    name: str

    def load(self) -> Identify:
        """Return a function that maps non-blank, single-line texts to their top language codes, in input order."""


@dataclass(frozen=True)
class FastTextIdentifier:
    """A fastText language ID model. ``name`` is its path on the executors, which must have ``fasttext`` installed."""

    name: str

    def load(self) -> Identify:
        try:
            import fasttext
        except ImportError as error:
            raise ImportError(
                f"Running {self.name} needs the fasttext package on every executor."
            ) from error
        model = fasttext.load_model(self.name)
        return lambda texts: [
            label.removeprefix("__label__") for (label,) in model.predict(texts, k=1)[0]
        ]


@dataclass(frozen=True)
class PretrainedDetector:
    """Runs a user-supplied ``Identifier`` on the executors in Arrow batches, loading it once per Python worker."""

    identifier: Identifier

    @property
    def name(self) -> str:
        return self.identifier.name

    def detect(self, df: DataFrame) -> DataFrame:
        identifier = self.identifier

        def identify(texts: pa.Array) -> pa.Array:
            non_null_texts = texts.drop_null().to_pylist()
            codes = iter(loaded(identifier)(non_null_texts) if non_null_texts else ())
            return pa.array(
                [
                    next(codes) if valid else None
                    for valid in texts.is_valid().to_pylist()
                ],
                pa.string(),
            )

        distribute_library(df.sparkSession)
        language = arrow_udf(identify, "string")(
            when(has_content("text"), on_one_line("text"))
        )
        return with_column_no_pushdown(
            repartition_if_needed(df), "detected_language", language
        )
