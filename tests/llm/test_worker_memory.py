"""Tests that Python worker memory stays bounded on long documents. All texts are synthetic."""

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import col, expr, lit

from commentlens.llm import near_dedup, packing
from commentlens.llm.minhash import shingle_sets
from commentlens.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from commentlens.sources.workspace import distribute_library
from tests.helpers import collect_column, settings
from tests.llm.corpora import generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_DOCUMENTS = 800
UNIQUE_WORDS_SQL = (
    "array_join(transform(sequence(1, 600), n -> md5(doc_id || '-' || n)), ' ')"
)


@pytest.fixture
def long_docs(spark):
    """Yield a DataFrame with over 4 MB of text per task, with the Arrow batch size config unset."""
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield spark.range(N_DOCUMENTS).select(
            col("id").alias("doc_id"), lit(generate_text(4_000, 0)).alias("text")
        )


@pytest.fixture
def batch_bytes(spark):
    return spark.sparkContext.accumulator((), AddingAccumulatorParam(()))


def track_batch_bytes(func, batch_bytes):
    def record_size(batch):
        batch_bytes.add((batch.nbytes,))
        return batch

    return lambda *args: func(*args[:-1], map(record_size, args[-1]))


def assert_small_batches(batch_bytes):
    assert sum(batch_bytes.value) > 15e6 and max(batch_bytes.value) < 2.2e6


def test_near_dedup_uses_small_batches(long_docs, batch_bytes, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_describe_sets",
        track_batch_bytes(near_dedup._describe_sets, batch_bytes),
    )
    assert near_dedup.drop_near_duplicates(long_docs).count() == 1
    assert_small_batches(batch_bytes)


def test_packing_uses_small_batches(
    long_docs, batch_bytes, word_vocabulary, monkeypatch
):
    monkeypatch.setattr(
        packing,
        "_encode_blocks",
        track_batch_bytes(packing._encode_blocks, batch_bytes),
    )
    pieces_df = packing.explode_sequence_pieces(
        packing.pack_sequences(long_docs, word_vocabulary, end_id=2)
    )
    assert pieces_df.filter("start = 0").count() == N_DOCUMENTS
    assert_small_batches(batch_bytes)


@pytest.mark.parametrize("operator", [score_toxicity, drop_toxic])
def test_toxicity_scoring_uses_small_batches(long_docs, batch_bytes, operator):
    class SpyModel(ToxicityModel):
        def window_margins(self, words):
            batch_bytes.add((sum(map(len, words)),))
            return np.zeros(len(words))

    result_df = operator(
        long_docs.withColumn("text", expr(UNIQUE_WORDS_SQL)), SpyModel(b"", b"")
    )
    assert len(result_df.drop("text").collect()) == N_DOCUMENTS
    assert_small_batches(batch_bytes)


def test_task_compresses_common_word_once_and_scores_correctly_with_full_cache(spark):
    n_compressed = spark.sparkContext.accumulator(0)

    class SpyModel(ToxicityModel):
        def window_margins(self, words):
            n_compressed.add(words.count("ffff"))
            return np.array([int(word[:4], 16) / 0xFFFF for word in words])

    margin = SpyModel(b"", b"").margin(
        expr(f"split({UNIQUE_WORDS_SQL} || ' ffff', ' ')")
    )
    distribute_library(spark)
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1m"}):
        actual = collect_column(
            spark.range(400, numPartitions=1).toDF("doc_id"), margin
        )
    top_words = [
        max(hashlib.md5(f"{doc_id}-{n}".encode()).hexdigest() for n in range(1, 601))
        for doc_id in range(400)
    ]
    assert actual == pytest.approx(
        [(1 + (int(word[:4], 16) / 0xFFFF) ** 2) / 2 for word in top_words]
    )
    assert n_compressed.value == 1


def test_configured_batch_size_is_not_overridden(spark, odd_docs):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "16m"}):
        score_toxicity(odd_docs, ToxicityModel(b"", b""))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "16m"


def test_shingling_peak_memory_does_not_scale_with_text_count():
    def measure_peak_bytes(n_texts):
        texts = pa.array([generate_text(4_000, 0)] * n_texts)
        tracemalloc.start()
        try:
            assert sum(1 for _ in shingle_sets(texts, 5)) == n_texts
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(800) < 1.5 * measure_peak_bytes(100)


def test_shingle_sets_are_independent_of_batching():
    texts = [
        None,
        "",
        generate_text(500_000, "long"),
        None,
        "Two words",
        *(generate_text(30_000, n) for n in range(12)),
        " ",
        None,
    ]
    unbatched = [
        shingles
        for text in texts
        for shingles in shingle_sets(pa.array([text], pa.string()), 5)
    ]
    batched = list(shingle_sets(pa.array(["cut off", *texts])[1:], 5))
    assert len(batched) == len(texts) and all(map(np.array_equal, batched, unbatched))
    assert len(batched[2]) == 500_000 - 4 and not list(
        shingle_sets(pa.array([], pa.string()), 5)
    )
