"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

Runtime is dominated by the E-step, which iterates each document's topic distribution to convergence.
``pyspark.ml.clustering.LDA`` runs it one document and one iteration at a time, so a very long document can stall its
task for minutes. This implementation vectorises across short documents, extrapolates over many iterations for long
ones, and has Spark sum the per-task sufficient statistics by topic. The updates, tolerance and random sampling match
Spark ML, so both produce the same topics for a given seed.

Each document is a row with a unique key and a non-empty sparse vector ``features``.

Variable names follow the paper: ``alpha`` is the document-topic prior, ``gamma`` holds the per-document variational
topic weights, and ``theta`` and ``beta`` are the document-topic and topic-term distributions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from commentlens.sources.workspace import materialize, distribute_library

LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.01
TOLERANCE = 1e-3

_START_SHAPE = 100.0
# Spark ML initialises topic distribution inference with this seed, regardless of the training seed.
_MIXTURE_SEED = 1_421_925_485
_NEARLY_ZERO = 1e-100
# A block of documents that are updated together should fit in one core's CPU cache.
_VALUES_PER_BLOCK = 1 << 17
_STEPS_BEFORE_LEAPS = 200
_LEAP_ERROR = 3e-4
_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)
_TOTALS_SCHEMA = "topic bigint, totals binary"


class TopicModel(NamedTuple):
    """LDA parameters: the topic-by-feature ``weights`` matrix and the document-topic Dirichlet ``prior``."""

    weights: np.ndarray
    prior: np.ndarray


def fit(
    documents: DataFrame,
    key: str,
    n_features: int,
    n_topics: int,
    passes: int,
    seed: int,
) -> TopicModel:
    """Fit a topic model on materialised ``documents``. Each pass samples them with replacement at fraction 1.0."""
    spark = documents.sparkSession
    distribute_library(spark)
    rng = spark._jvm.java.util.Random(seed)
    n_partitions = documents.rdd.getNumPartitions()
    n_updates = 0
    model = TopicModel(
        _sample_initial_weights(spark, rng.nextLong(), n_topics, n_features),
        np.full(n_topics, 1 / n_topics),
    )
    for _ in range(passes):
        sample = documents.sample(True, 1.0, rng.nextLong())
        if sample.isEmpty():
            continue
        base_seed, n_updates = rng.nextLong(), n_updates + 1
        initial_gammas = [
            _sample_initial_weights(spark, base_seed + partition_id, 1, n_topics)
            for partition_id in range(n_partitions)
        ]
        expected_counts, mean_elog_theta = _compute_sufficient_stats(
            _unpack_sparse_vectors(sample, key), model, initial_gammas
        )
        learning_rate = (LEARNING_OFFSET + n_updates) ** -LEARNING_DECAY
        weights = (1 - learning_rate) * model.weights + learning_rate * (
            expected_counts + 1 / n_topics
        )
        model = TopicModel(
            weights, _update_prior(model.prior, mean_elog_theta, learning_rate)
        )
    return model


def infer_topic_distributions(
    model: TopicModel, documents: DataFrame, key: str
) -> DataFrame:
    """Return a materialised DataFrame with each document's ``key`` and its topic distribution in ``mixture``."""
    spark = documents.sparkSession
    distribute_library(spark)
    beta_broadcast = spark.sparkContext.broadcast(_exp_expected_log_beta(model))
    alpha = model.prior
    initial_gamma = _sample_initial_weights(spark, _MIXTURE_SEED, 1, len(alpha))

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            gamma = _infer_topic_weights(
                *_unpack_batch(batch), beta_broadcast.value, alpha, initial_gamma
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "mixture": list(gamma / gamma.sum(axis=1, keepdims=True)),
                }
            )

    schema = (
        f"key {documents.schema[key].dataType.simpleString()}, mixture array<double>"
    )
    topic_distributions = materialize(
        _unpack_sparse_vectors(documents, key)
        .mapInArrow(infer_partition, schema)
        .withColumnRenamed("key", key)
    )
    beta_broadcast.destroy()
    return topic_distributions


def _unpack_sparse_vectors(documents: DataFrame, key: str) -> DataFrame:
    vector = unwrap_udt("features")
    return documents.select(key, vector["indices"], vector["values"]).toDF(
        "key", "features", "amounts"
    )


def _compute_sufficient_stats(
    sample: DataFrame, model: TopicModel, initial_gammas: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step and return the expected topic-feature counts and each topic's mean E[log theta].

    Each topic's row of totals holds its per-feature statistics, then the sum of E[log theta], then the document count.
    """
    exp_elog_beta = _exp_expected_log_beta(model)
    alpha = model.prior
    beta_broadcast = sample.sparkSession.sparkContext.broadcast(exp_elog_beta)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        beta_by_topic = np.ascontiguousarray(beta_broadcast.value.T)
        initial_gamma = initial_gammas[TaskContext.get().partitionId()]
        totals = np.zeros((len(alpha), len(beta_broadcast.value) + 2))
        for batch in filter(len, batches):
            # Duplicate samples of a document are adjacent, so deduplicate them and run inference only once.
            run_ends = pc.run_end_encode(batch["key"]).run_ends.to_numpy()
            sample_counts, (lengths, indices, values) = np.diff(
                run_ends, prepend=0
            ), _unpack_batch(batch.take(run_ends - 1))
            gamma = _infer_topic_weights(
                lengths, indices, values, beta_broadcast.value, alpha, initial_gamma
            )
            exp_elog_theta = np.exp(_digamma(gamma)).T
            phi_norm = sum(
                beta_k[indices] * theta_k.repeat(lengths)
                for beta_k, theta_k in zip(beta_by_topic, exp_elog_theta)
            )
            scaled_values = values / (phi_norm + _NEARLY_ZERO)
            for topic_totals, theta_k in zip(totals, exp_elog_theta * sample_counts):
                topic_totals += np.bincount(
                    indices, scaled_values * theta_k.repeat(lengths), len(topic_totals)
                )
            totals[:, -2] += sample_counts @ _dirichlet_expectation(gamma)
            totals[:, -1] += len(batch)
        yield from map(_build_totals_batch, range(len(totals)), totals)

    partition_stats = sample.mapInArrow(compute_partition_stats, _TOTALS_SCHEMA)
    rows = (
        partition_stats.repartition("topic")
        .mapInArrow(_sum_topic_totals, _TOTALS_SCHEMA)
        .collect()
    )
    beta_broadcast.destroy()
    totals = np.array([np.frombuffer(row.totals) for row in sorted(rows)])
    return totals[:, :-2] * exp_elog_beta.T, totals[:, -2] / totals[:, -1]


def _sum_topic_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        for topic, totals in zip(batch["topic"].to_pylist(), batch["totals"]):
            sums[topic] += np.frombuffer(totals.as_buffer())
    yield from map(_build_totals_batch, sums, sums.values())


def _build_totals_batch(topic: int, totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"topic": [topic], "totals": [totals.tobytes()]})


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of entries per document, the flattened feature indices and the flattened values."""
    lengths = batch["features"].value_lengths()
    indices = batch["features"].flatten()
    return (
        np.asarray(lengths, np.intp),
        np.asarray(indices, np.intp),
        np.asarray(batch["amounts"].flatten()),
    )


def _infer_topic_weights(
    lengths: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    exp_elog_beta: np.ndarray,
    alpha: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Infer topic weights in blocks of similar-length documents, regrouping unconverged ones into new blocks."""
    gamma = start.repeat(len(lengths), axis=0)
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        unconverged = []
        while len(pending):
            positions = np.arange(lengths[pending[0]])
            block, pending = np.split(
                pending, [max(_VALUES_PER_BLOCK // (len(positions) * len(alpha)), 1)]
            )
            valid_mask = positions < lengths[block, None]
            entry_offsets = offsets[block, None] + positions * valid_mask
            block_beta = (
                exp_elog_beta.take(indices[entry_offsets], axis=0)
                .transpose(0, 2, 1)
                .copy()
            )
            if block_beta[0].size > _VALUES_PER_BLOCK:
                gamma[block], is_unconverged = _infer_long_document_weights(
                    start[0], block_beta[0], values[entry_offsets[0]], alpha
                ), [False]
            else:
                gamma[block], is_unconverged = _update_block_weights(
                    gamma[block], block_beta, values[entry_offsets] * valid_mask, alpha
                )
            unconverged.append(block[is_unconverged])
        pending = np.concatenate(unconverged)
    return gamma


def _update_block_weights(
    gamma: np.ndarray, exp_elog_beta: np.ndarray, values: np.ndarray, alpha: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``gamma`` in place until at least half the block converges. Return it with a mask of unconverged documents."""
    is_unconverged = np.ones(len(gamma), bool)
    while 2 * np.count_nonzero(is_unconverged) > len(gamma):
        exp_elog_theta = np.exp(_digamma(gamma))
        scaled_values = values / (
            (exp_elog_theta[:, None, :] @ exp_elog_beta)[:, 0] + _NEARLY_ZERO
        )
        new_gamma = (
            exp_elog_theta * (exp_elog_beta @ scaled_values[:, :, None])[:, :, 0]
            + alpha
        )
        change = np.abs(new_gamma - gamma).sum(axis=1)
        np.copyto(gamma, new_gamma, where=is_unconverged[:, None])
        is_unconverged &= change > TOLERANCE * len(alpha)
    return gamma, is_unconverged


def _infer_long_document_weights(
    gamma: np.ndarray, exp_elog_beta: np.ndarray, values: np.ndarray, alpha: np.ndarray
) -> np.ndarray:
    """Return the converged topic weights of a document that fills an entire block.

    Longer documents need more iterations, so plain fixed-point iteration is quadratic in document length. Each step
    is approximately linear in the previous one, so a power of the Jacobian can extrapolate over many iterations. An
    extrapolation is accepted only if the step at its endpoint matches the prediction and still exceeds the tolerance.
    """

    def compute_step(point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        exp_elog_theta = np.exp(_digamma(point))
        phi_norm = exp_elog_theta @ exp_elog_beta + _NEARLY_ZERO
        return (
            exp_elog_theta * (exp_elog_beta @ (values / phi_norm)) + alpha - point,
            exp_elog_theta,
            phi_norm,
        )

    identity = np.eye(len(alpha))
    n_steps = 1
    n_iterations = 0
    while True:
        step, exp_elog_theta, phi_norm = compute_step(gamma)
        new_gamma = gamma + step
        n_iterations = n_iterations + 1
        if not np.abs(step).mean() > TOLERANCE:
            return new_gamma
        if n_iterations > _STEPS_BEFORE_LEAPS:
            scaled_beta = exp_elog_beta * (np.sqrt(values) / phi_norm)
            jacobian = (
                np.diag(new_gamma - alpha)
                - np.outer(exp_elog_theta, exp_elog_theta)
                * (scaled_beta @ scaled_beta.T)
            ) * _trigamma(gamma)
            transition = np.block([[jacobian, identity], [0 * identity, identity]])
            n_steps = 2 * n_steps
            while n_steps > 1:
                power, sum_of_powers = np.hsplit(
                    np.linalg.matrix_power(transition, n_steps)[: len(alpha)], 2
                )
                extrapolated = gamma + sum_of_powers @ step
                if np.all(extrapolated > alpha / 2):
                    actual_step = compute_step(extrapolated)[0]
                    residual = actual_step - power @ step
                    step_size = np.abs(actual_step).mean()
                    if (
                        step_size > TOLERANCE
                        and np.abs(residual).mean() < _LEAP_ERROR * step_size
                    ):
                        # The residual grows quadratically with distance, so its mean is a third of its final value.
                        new_gamma = np.maximum(
                            extrapolated + sum_of_powers @ residual / 3, alpha
                        )
                        break
                n_steps //= 2
        gamma = new_gamma


def _update_prior(
    alpha: np.ndarray, mean_elog_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a Newton step towards the maximum-likelihood prior (Minka, 2000), provided all values stay positive."""
    gradient = mean_elog_theta - _dirichlet_expectation(alpha)
    hessian_diag = -_trigamma(alpha)
    correction = np.sum(gradient / hessian_diag) / (
        1 / _trigamma(alpha.sum()) + np.sum(1 / hessian_diag)
    )
    new_alpha = alpha - learning_rate * (gradient - correction) / hessian_diag
    return new_alpha if np.all(new_alpha > 0) else alpha


def _exp_expected_log_beta(model: TopicModel) -> np.ndarray:
    """Return exp(E[log beta]), the geometric mean of each feature's probability, as a feature-by-topic matrix."""
    return np.ascontiguousarray(
        np.exp([_dirichlet_expectation(topic) for topic in model.weights]).T
    )


def _dirichlet_expectation(concentration: np.ndarray) -> np.ndarray:
    return _digamma(concentration) - _digamma(concentration.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as Spark ML does: up to 3e-9 too low, which propagates to a trained model's sixth digit."""
    inverse_squared = np.square(1 / np.maximum(x, x - np.floor(x) + 49))
    return _exact_digamma(x) - inverse_squared * inverse_squared * (
        1 / 60 - inverse_squared * (1 / 126)
    )


def _exact_digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma from the asymptotic series at ``x + 6``, minus the six recurrence terms, summed in pairs."""
    shifted, pair_product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    series = _DIGAMMA_SERIES[0] * inverse_squared
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= inverse_squared
    return (
        np.log(shifted)
        - 0.5 * inverse
        + series
        - (2 * x + 5)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of digamma by complex-step differentiation, which avoids loss of precision."""
    return _exact_digamma(x + 1e-30j).imag / 1e-30


def _sample_initial_weights(
    spark: SparkSession, seed: int, n_rows: int, n_columns: int
) -> np.ndarray:
    """Sample gamma-distributed values with mean 1, using the same random number generator as Spark ML."""
    jvm = spark._jvm
    seed_array = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_array[0], seed_array[1] = (
        (bits + 2**31) % 2**32 - 2**31 for bits in (seed >> 32, seed)
    )
    distributions = jvm.breeze.stats.distributions
    rng = jvm.org.apache.commons.math3.random.MersenneTwister(seed_array)
    gamma_dist = distributions.Gamma(
        _START_SHAPE, 1 / _START_SHAPE, distributions.RandBasis(rng)
    )
    return np.array(
        [
            np.fromstring(gamma_dist.sample(n_columns).mkString(" "), sep=" ")
            for _ in range(n_rows)
        ]
    )
