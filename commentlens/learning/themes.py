"""Discover discussion themes without predefined topics, using latent Dirichlet allocation over videos."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from commentlens.functions.text import split_words
from commentlens.learning import lda
from commentlens.learning.hashing import choose_num_features
from commentlens.operators.ordering import with_global_row_number
from commentlens.operators.partitioning import lookup_join
from commentlens.session import run_concurrently
from commentlens.sources.sizes import task_count
from commentlens.sources.tables import union_sources
from commentlens.sources.workspace import materialize

THEME_SCHEMA = """
    source_lang string, theme_no int, terms array<string>, term_weights array<double>, n_videos bigint,
    theme_share double, example_video_id string"""

MAX_BUCKETS = 1 << 17
TERMS_PER_THEME = 10


def discover_themes(
    normalized: DataFrame, n_themes: int = 20, passes: int = 10, seed: int = 0
) -> DataFrame:
    """Fit ``n_themes`` themes per language, treating all of a video's ``normalized_text`` as one document.

    Returns each theme's top ``terms``, its mean proportion per video, the number of videos where it is dominant, and
    the video with its highest proportion. No term is dropped: documents are hashed term vectors with at most
    ``MAX_BUCKETS`` dimensions. Term frequencies are log-scaled so that a viral video cannot dominate every theme, and
    weighted by inverse document frequency.
    """
    term_counts = materialize(
        normalized.filter("video_id IS NOT NULL")
        .select(
            "source_lang",
            "video_id",
            explode(split_words("normalized_text")).alias("term"),
        )
        .groupBy("source_lang", "video_id", "term")
        .count()
    )
    language_stats = term_counts.groupBy("source_lang").agg(
        count_distinct("video_id"), approx_count_distinct("term")
    )
    corpus_sizes = {lang: counts for lang, *counts in language_stats.collect()}

    def fit_language_themes(lang: str) -> DataFrame:
        n_videos, vocab_size = corpus_sizes[lang]
        n_buckets = choose_num_features(vocab_size, MAX_BUCKETS)
        lang_term_counts = term_counts.filter(col("source_lang") == lang).withColumn(
            "index", pmod(F.hash("term"), lit(n_buckets))
        )
        buckets = materialize(_compute_bucket_idf(lang_term_counts, n_videos))
        n_features = buckets.count()
        documents = materialize(
            _build_document_vectors(lang_term_counts, buckets, n_features)
        )
        model = lda.fit(documents, "video_id", n_features, n_themes, passes, seed)
        topic_distributions = lda.infer_topic_distributions(
            model, documents, "video_id"
        )
        return _describe_themes(
            model, topic_distributions, lang_term_counts, buckets
        ).withColumn("source_lang", lit(lang))

    themes = run_concurrently(fit_language_themes, sorted(corpus_sizes))
    return union_sources(
        [normalized.sparkSession.createDataFrame([], THEME_SCHEMA).limit(0), *themes]
    )


def _compute_bucket_idf(term_counts: DataFrame, n_videos: int) -> DataFrame:
    """Return each non-empty hash bucket with its inverse document frequency and a zero-based ``feature`` index.

    Empty buckets get no index, because every task emits a dense theme-by-feature matrix on every pass.
    """
    bucket_idf = term_counts.groupBy("index").agg(
        expr(f"ln(({n_videos}L + 1) / count(DISTINCT video_id)) AS idf")
    )
    return with_global_row_number(bucket_idf, ["index"], "feature").withColumn(
        "feature", col("feature") - 1
    )


def _build_document_vectors(
    term_counts: DataFrame, buckets: DataFrame, n_features: int
) -> DataFrame:
    """Build a sparse TF-IDF vector per video. Spark has no expression to construct one, so it is parsed from JSON."""
    sparse_vector_sql = f"struct(0 AS type, {n_features} AS size, entries.feature AS indices, entries.amount AS values) AS vector"
    vector = from_json(
        to_json(struct(expr(sparse_vector_sql))),
        StructType([StructField("vector", VectorUDT())]),
    ).vector
    return (
        term_counts.select("video_id", "index", "count")
        .repartition(task_count(term_counts), "video_id")
        .groupBy("video_id", "index")
        .agg(F.sum("count").alias("count"))
        .join(broadcast(buckets), "index")
        .groupBy("video_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(feature, idf * log2(1 + count) AS amount))) AS entries"
            )
        )
        .sortWithinPartitions("video_id")
        .select("video_id", vector.alias("features"))
    )


def _describe_themes(
    model: lda.TopicModel,
    topic_distributions: DataFrame,
    term_counts: DataFrame,
    buckets: DataFrame,
) -> DataFrame:
    """Summarise each theme, representing each top hash bucket by its most common term among the theme's videos."""
    candidate_terms = term_counts.join(
        broadcast(_get_top_buckets(model, buckets)), "index"
    )
    top_terms = (
        lookup_join(candidate_terms, topic_distributions, "video_id", "term", "inner")
        .groupBy("topic", "index", "weight", "term")
        .agg(expr("sum(mixture[topic]) AS use"))
        .groupBy("topic", "index", "weight")
        .agg(expr("min_by(term, struct(-use, term)) AS term"))
        .groupBy("topic")
        .agg(expr("sort_array(collect_list(struct(weight, term)), false) AS leading"))
    )
    theme_stats = (
        topic_distributions.selectExpr("*", "posexplode(mixture) AS (topic, share)")
        .groupBy("topic")
        .agg(
            expr(
                "count_if(topic + 1 = array_position(mixture, array_max(mixture))) AS n_videos"
            ),
            expr("avg(share) AS theme_share"),
            expr("min_by(video_id, struct(-share, video_id)) AS example_video_id"),
        )
    )
    return top_terms.join(theme_stats, "topic").selectExpr(
        "int(topic + 1) AS theme_no",
        "leading.term AS terms",
        "leading.weight AS term_weights",
        *theme_stats.columns[1:],
    )


def _get_top_buckets(model: lda.TopicModel, buckets: DataFrame) -> DataFrame:
    """Return each theme's highest-weighted buckets. Like the model, the collected data is bounded by ``MAX_BUCKETS``."""
    bucket_indices = np.sort(buckets.select("index").toArrow()["index"].to_numpy())
    weights = model.weights.T
    top_features = np.argsort(-weights, axis=0)[:TERMS_PER_THEME]
    topics = np.broadcast_to(np.arange(weights.shape[1]), top_features.shape)
    columns = {
        "topic": topics,
        "index": bucket_indices[top_features],
        "weight": (weights / weights.sum(axis=0))[top_features, topics],
    }
    return buckets.sparkSession.createDataFrame(
        pa.table({name: values.ravel() for name, values in columns.items()})
    )
