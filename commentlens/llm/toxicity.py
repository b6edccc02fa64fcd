"""Score toxicity by how much better a text compresses with a toxic zstandard dictionary than with a non-toxic one.

Labels are per document, but toxicity usually comes from a few words among thousands. Dictionaries trained on whole
documents would be nearly identical, and in a long window the compression gain from one word is lost in the noise. Each
window is therefore a single word, and training first selects the windows that explain the labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exp,
    explode,
    length,
    struct,
    xxhash64,
)

from commentlens.llm.corpus import tokenize_words, prepare_workers, select_texts
from commentlens.operators.partitioning import (
    repartition_if_needed,
    with_column_no_pushdown,
)
from commentlens.sources.workspace import materialize

MAX_EXAMPLES = 100_000
DICTIONARY_WINDOWS = 10_000
MAX_WINDOW_CHARS = 64
MIN_TOXIC_SHARE = 0.7
INDICATOR_WORDS_PER_DOCUMENT = 3
TOP_K_WINDOWS = 2

# zstandard finds no matches in the last bytes of its input, so pad each window with bytes present in every dictionary.
_WINDOW_PADDING = bytes(16)
# One byte less than the size of a frame containing a single match.
_FRAME_OVERHEAD = 15
_TRAINED_BYTES = 2_048
_MIN_TRAINING_WINDOWS = 200
_WINDOWS_PER_CALL = 20_000
_CACHE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Two zstandard dictionaries and a logistic curve that maps a document's compression margin to a probability."""

    toxic_dictionary: bytes = field(repr=False)
    ordinary_dictionary: bytes = field(repr=False)
    slope: float = 0.0
    intercept: float = 0.0

    def window_margins(self, words: Sequence[str]) -> np.ndarray:
        """Return a margin from -1 to 1 per word, positive when the toxic dictionary compresses its window better."""
        compressors = [
            _build_compressor(self.ordinary_dictionary),
            _build_compressor(self.toxic_dictionary),
        ]
        margins = [np.zeros(0)]
        for start in range(0, len(words), _WINDOWS_PER_CALL):
            windows = [
                _encode_window(word)
                for word in words[start : start + _WINDOWS_PER_CALL]
            ]
            sizes = np.array(
                [
                    list(map(len, map(compressor.compress, windows)))
                    for compressor in compressors
                ]
            )
            non_toxic_sizes, toxic_sizes = np.maximum(sizes - _FRAME_OVERHEAD, 1)
            margins.append(
                (non_toxic_sizes - toxic_sizes) / (non_toxic_sizes + toxic_sizes)
            )
        return np.concatenate(margins)

    def margin(self, words: Column) -> Column:
        """Return the mean squared margin of a document's top-k windows; negative and missing margins count as 0.

        Squaring keeps the spurious matches found in any long text far below one clearly toxic word. Each task caches
        the margins of the first ``_CACHE_BYTES`` of words it processes, which include the common ones.
        """

        @arrow_udf("double")
        def compression_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_words = pa.array([], pa.large_string())
            cached_margins = np.zeros(0)
            for documents in batches:
                # Dictionary encoding assigns indices by first occurrence, so cached words keep their indices.
                dict_encoded = pa.concat_arrays(
                    [cached_words, documents.flatten().cast(cached_words.type)]
                ).dictionary_encode()
                margins = np.append(
                    cached_margins,
                    self.window_margins(
                        dict_encoded.dictionary[len(cached_words) :].to_pylist()
                    ),
                )
                indices = dict_encoded.indices.to_numpy()[len(cached_words) :]
                if dict_encoded.dictionary.nbytes <= _CACHE_BYTES:
                    cached_words = dict_encoded.dictionary
                    cached_margins = margins
                top_margins = np.zeros((len(documents), TOP_K_WINDOWS))
                for row, word_indices in zip(
                    top_margins,
                    np.split(indices, np.cumsum(documents.value_lengths().to_numpy())),
                ):
                    row[: len(word_indices)] = np.sort(margins[word_indices])[
                        -TOP_K_WINDOWS:
                    ]
                pa.default_memory_pool().release_unused()
                yield pa.array(np.square(top_margins.clip(0)).mean(axis=1))

        return compression_margin(words)

    def score(self, text_col: str) -> Column:
        return 1 / (
            1
            + exp(
                -(self.slope * self.margin(_distinct_words(text_col)) + self.intercept)
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dictionary_windows: int = DICTIONARY_WINDOWS,
) -> ToxicityModel:
    """Train both dictionaries and calibrate the score on the documents listed in ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_examples`` labelled documents are used, sampled by a hash of ``doc_id``. All their words are counted
    in Spark. Each dictionary holds up to ``dictionary_windows`` of its class's most frequent windows, and only these
    are collected to the driver. This does not limit scoring: other words compress according to their similarity.

    Label rows with nulls are dropped, and a document with conflicting labels counts as toxic. With no toxic examples
    every text scores low; with no examples at all, every text scores 0.5. Other columns of both inputs are ignored.
    """
    if max_examples < 1 or dictionary_windows < 1:
        raise ValueError(
            "Training needs room for at least one example and one window per dictionary."
        )
    prepare_workers(docs.sparkSession)
    texts = select_texts(docs)
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = repartition_if_needed(texts).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.select("doc_id", "toxic", _distinct_words("text").alias("words"))
    )
    model = ToxicityModel(
        *map(_train_dictionary, _select_training_words(examples, dictionary_windows))
    )
    histogram = (
        examples.groupBy(F.round(model.margin(col("words")), 2).alias("margin"))
        .agg(count("*"), F.sum("toxic"))
        .collect()
    )
    slope, intercept = _calibrate(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Every word is scored, so a single toxic span is detected regardless of text length. Null, empty and wordless texts
    get the lowest margin. Identical texts get identical scores, duplicate rows are preserved, and empty input gives
    empty output. Other columns pass through; existing ``score`` and ``predicted`` columns are overwritten.
    """
    prepare_workers(docs.sparkSession)
    scored = repartition_if_needed(docs).withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that ``score_toxicity`` would not flag, with their columns unchanged."""
    prepare_workers(docs.sparkSession)
    nested_df = repartition_if_needed(docs).select(struct("*").alias("row"))
    return (
        with_column_no_pushdown(nested_df, "score", model.score("row.text"))
        .filter(col("score") < threshold)
        .select("row.*")
    )


def _distinct_words(text_col: str) -> Column:
    return array_distinct(tokenize_words(text_col))


def _encode_window(word: str) -> bytes:
    return f" {word} ".encode() + _WINDOW_PADDING


def _select_training_words(
    examples: DataFrame, n_words: int
) -> tuple[list[str], list[str]]:
    """Return the toxic and non-toxic training words, most frequent first.

    Each toxic document contributes only its top few indicator words. This excludes its other rare words, which would
    look just as toxic if the document has many duplicates.
    """
    doc_words = examples.select("doc_id", "toxic", explode("words").alias("word"))
    counts = materialize(
        doc_words.filter(length("word") <= MAX_WINDOW_CHARS)
        .groupBy("word")
        .agg(count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    )
    evidence_window = Window.partitionBy("doc_id").orderBy(desc("evidence"), "word")
    indicator_counts = (
        doc_words.filter("toxic = 1")
        .join(broadcast(_find_toxic_word_candidates(counts, n_words)), "word")
        .withColumn("rank", dense_rank().over(evidence_window))
        .filter(col("rank") <= INDICATOR_WORDS_PER_DOCUMENT)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return _most_common(indicator_counts, n_words), _most_common(
        counts.filter("2 * n_toxic < n"), n_words
    )


def _find_toxic_word_candidates(counts: DataFrame, n_words: int) -> DataFrame:
    """Return the words more associated with toxic documents than any equally frequent word would be by chance.

    ``evidence`` is the exponent of the Chernoff bound on that probability for a single word.
    """
    n_toxic, n = counts.selectExpr(
        "coalesce(sum(n_toxic), 0)", "coalesce(sum(n), 0)"
    ).first()
    base_rate = (n_toxic + 1) / (n + 2)
    evidence_sql = f"""
        n_toxic * ln(n_toxic / n / {base_rate!r}D)
        + coalesce((n - n_toxic) * ln((n - n_toxic) / n / {1 - base_rate!r}D), 0) AS evidence"""
    # Safe to broadcast: a word counts at most once per example, so there are no more distinct counts than examples.
    frequency_counts = broadcast(counts.groupBy("n").agg(count("*").alias("n_peers")))
    return (
        counts.filter(
            col("n_toxic") >= (base_rate + MIN_TOXIC_SHARE * (1 - base_rate)) * col("n")
        )
        .join(frequency_counts, "n")
        .selectExpr("word", "n_peers", evidence_sql)
        .filter("evidence >= ln(n_peers)")
        .orderBy(desc("evidence"), "word")
        .limit(n_words)
    )


def _most_common(counts: DataFrame, n_words: int) -> list[str]:
    return [
        row.word for row in counts.orderBy(desc("n"), "word").limit(n_words).collect()
    ]


def _train_dictionary(words: Sequence[str]) -> bytes:
    """Train zstandard's entropy tables and common fragments, then append the whole words, since training splits them."""
    windows = [_encode_window(word) for word in reversed(words)]
    if not windows:
        return _WINDOW_PADDING
    samples = windows * math.ceil(_MIN_TRAINING_WINDOWS / len(windows))
    dictionary = zstandard.train_dictionary(
        _TRAINED_BYTES, samples, k=256, d=8, split_point=1.0, steps=1
    )
    return dictionary.as_bytes() + _WINDOW_PADDING + b"".join(windows)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that searches its dictionary thoroughly and writes a minimal frame header."""
    window_log = max(len(dictionary).bit_length() + 1, 20)
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log,
        hash_log=window_log - 3,
        chain_log=window_log - 3,
        search_log=4,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False,
        write_dict_id=False,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    )


def _calibrate(
    margins: np.ndarray, n: np.ndarray, n_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a histogram using damped Newton steps. The targets are smoothed as in Platt (1999)."""
    total_toxic = n_toxic.sum()
    total_non_toxic = (n - n_toxic).sum()
    targets = n_toxic * (total_toxic + 1) / (total_toxic + 2) + (n - n_toxic) / (
        total_non_toxic + 2
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    ridge = 1e-4
    for _ in range(300):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (n * probs * (1 - probs)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (n * probs - targets) + ridge * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
