"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and read back as the next
stage's input, so no stage depends on the executors that ran the previous one. ``sf_dir`` contains the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from commentlens.functions.text import has_content
from commentlens.llm.corpus import load, tokenize_words
from commentlens.llm.decontamination import drop_contaminated
from commentlens.llm.line_dedup import drop_repeated_lines, trim_repeated_passage
from commentlens.llm.near_dedup import drop_near_duplicates
from commentlens.llm.queries import train_toxicity_model, training_pieces
from commentlens.llm.toxicity import drop_toxic
from commentlens.sources import files
from commentlens.sources.workspace import new_folder_path

# Shorter texts can match by chance, so they are not evidence that a document contains a benchmark item.
MIN_REMNANT_WORDS = 10


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels and drop documents scoring 0.7 or higher. Texts without words are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir), threshold=0.7)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each line in only one of them.

    ``n_chars`` is updated where the text changed, and documents left without content are dropped. Documents with no
    lines removed are returned unchanged, even if their text is null.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return (
        deduped_df.filter((col("n_dropped") == 0) | has_content("text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% five-word shingle overlap). Texts without words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage that matches a benchmark item. Texts without words are kept.

    Line deduplication has already removed the inner lines of items that leaked into many documents, so the trimmed
    version of each item is matched too.
    """
    items = load(spark, sf_dir, "benchmark").select("item_id", "text")
    trimmed_items = items.withColumn("text", trim_repeated_passage("text")).filter(
        size(tokenize_words("text")) >= MIN_REMNANT_WORDS
    )
    return drop_contaminated(
        docs, items.union(trimmed_items), shingle_words=5, min_similarity=0.8
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 4,096, returning one row per document segment with its position and token ids.

    A document without text contributes only the end-of-text token.
    """
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory of ``output``, which defaults to a new directory in ``spark.checkpoint.dir``.
    Pass the ``output`` of an interrupted run to resume after its last completed stage.

    Every stage except the last preserves its input columns, regardless of their names. Rows that share a ``doc_id``
    count as one document, rows with a null ``doc_id`` are never treated as duplicates, and empty input produces empty
    output.
    """
    output = output or new_folder_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{output}/{name}/_SUCCESS"):
            staging_path = f"{output}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
