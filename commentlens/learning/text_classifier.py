"""A bag-of-words classifier built on Spark ML."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    regexp_extract_all,
)

from commentlens.functions.literals import sql_array
from commentlens.functions.text import lowercase
from commentlens.learning.hashing import choose_num_features
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.sources import files, word_lists
from commentlens.sources.workspace import materialize

# A token is a kana or Chinese character, a word, an emoji, or a symbol that indicates a price, address or link.
_TOKEN_PATTERN = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]|[\p{L}\p{M}]+|[\p{S}@/]"

# Maximum number of weights in a model, across all classes.
MAX_WEIGHTS = 1 << 21


def sparse_regression() -> Estimator:
    """Build a logistic regression for labels that depend on a few predictive words. Elastic net zeroes the rest."""
    return LogisticRegression(
        regParam=0.01, elasticNetParam=0.5, maxIter=15, tol=1e-4, weightCol="weight"
    )


def naive_bayes() -> Estimator:
    """Build a naive Bayes estimator for labels where most words are predictive. It trains in a single pass."""
    return NaiveBayes(smoothing=0.5, weightCol="weight")


@dataclass(frozen=True)
class TextClassifier:
    """Predicts class probabilities from ``text`` alone. ``stages`` is ``None`` if there are fewer than two ``classes``."""

    classes: list[str]
    stages: PipelineModel | None

    @classmethod
    def fit(cls, examples: DataFrame, estimator: Estimator) -> TextClassifier:
        """Train on rows of ``text``, a string ``label`` and a ``weight``. Words are hashed, so none is dropped."""
        tokenized = materialize(examples.select(_tokenize_text(), "label", "weight"))
        classes = sorted(
            row.label
            for row in word_lists.collect_word_list(
                tokenized.select("label").distinct(), "class"
            )
        )
        if len(classes) < 2:
            return cls(classes, None)
        indexed = tokenized.withColumn(
            "label", expr(f"double(array_position({sql_array(classes)}, label) - 1)")
        )
        (vocab_size,) = (
            tokenized.select(explode("words").alias("word"))
            .agg(approx_count_distinct("word"))
            .first()
        )
        n_features = choose_num_features(vocab_size, MAX_WEIGHTS // len(classes))
        vectorizer = HashingTF(
            inputCol="words", outputCol="features", numFeatures=n_features, binary=True
        )
        pipeline_model = Pipeline(stages=[vectorizer, estimator]).fit(indexed)
        _drop_training_summary(pipeline_model.stages[-1], examples.sparkSession)
        return cls(classes, pipeline_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a classifier written by ``save``."""
        classes = json.loads(files.read_text(spark, f"{path}/classes.json"))
        return cls(
            classes, PipelineModel.load(f"{path}/stages") if len(classes) > 1 else None
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory for reuse in batch and streaming jobs."""
        if self.stages is not None:
            self.stages.save(f"{path}/stages")
        files.create_file_atomically(
            spark, f"{path}/classes.json", json.dumps(self.classes).encode()
        )

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, a map from each class to its probability."""
        if self.stages is None:
            scored = df
            probabilities = array_repeat(lit(1.0), len(self.classes))
        else:
            scored = self.stages.transform(
                repartition_if_needed(df).select("*", _tokenize_text())
            )
            probabilities = vector_to_array(col("probability"))
        probability_map = map_from_arrays(expr(sql_array(self.classes)), probabilities)
        return scored.select(*df.columns, probability_map.alias("chances"))


def _drop_training_summary(model: Model, spark: SparkSession) -> None:
    """Clear the summary: it references the session, which Spark 4.1 cannot serialise after any use of ``Observation``."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def _tokenize_text() -> Column:
    return regexp_extract_all(lowercase("text"), lit(_TOKEN_PATTERN), 0).alias("words")
