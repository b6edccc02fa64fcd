"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a full table and summarize its output.

``data_dir`` contains the ``documents``, toxicity ``labels``, ``benchmark`` and ``embeddings`` tables, each stored as
``NAME.parquet``. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from commentlens.llm.chat_format import format_chats, extract_masked_texts, parse_turns
from commentlens.llm.corpus import load, select_texts
from commentlens.llm.decontamination import find_benchmark_matches, contamination_report
from commentlens.llm.line_dedup import drop_repeated_lines
from commentlens.llm.near_dedup import find_near_duplicate_groups
from commentlens.llm.neighbors import nearest_neighbors
from commentlens.llm.packing import pack_sequences, explode_sequence_pieces
from commentlens.llm.sharding import shuffle_into_shards
from commentlens.llm.token_counts import with_token_counts
from commentlens.llm.token_store import read_token_store, write_token_store
from commentlens.llm.tokenization import Vocabulary
from commentlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from commentlens.sources.workspace import new_folder_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and return each document's offset, length and checksum."""
    store_path = new_folder_path(spark, "token-store")
    write_token_store(
        load(spark, data_dir, "documents"),
        store_path,
        Vocabulary.load(BYTE_VOCABULARY),
        end_id=0,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    texts = select_texts(load(spark, data_dir, "documents"))
    return with_token_counts(texts, Vocabulary.load(BYTE_VOCABULARY), limit=512).drop(
        "text"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its position and token ids."""
    return explode_sequence_pieces(
        pack_sequences(
            docs, Vocabulary.load(WORD_VOCABULARY), end_id=2, sequence_length=4096
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each piece's position and checksum."""
    pieces = training_pieces(load(spark, data_dir, "documents")).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse the output back, and hash the turns and the text selected by the loss mask."""
    parsed = format_chats(records).withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "learned": array_join(
                extract_masked_texts(col("formatted"), col("loss_mask")), ""
            ),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(transform(turns, turn -> turn.role || '\\n' || turn.text || '\\n'), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def is_held_out() -> Column:
    """Return a predicate matching the third of the documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    return train_toxicity(docs, load(spark, data_dir, "labels").filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    texts = select_texts(load(spark, data_dir, "documents"))
    scored = score_toxicity(
        texts, train_toxicity_model(spark, texts, data_dir), threshold=0.7
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best match."""
    docs = load(spark, data_dir, "documents")
    return contamination_report(
        docs, find_benchmark_matches(docs, load(spark, data_dir, "benchmark"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40 or more characters found in at least five documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(
        select_texts(load(spark, data_dir, "documents")), min_documents=5, min_chars=40
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 balanced shards and return each document's position, size and checksum.

    ``law = 'rows'`` indicates that shards are balanced by row count. Changing the number of shards requires a full
    reshuffle, so ``grown_shard`` is null.
    """
    return shuffle_into_shards(
        select_texts(load(spark, data_dir, "documents")), n_shards=24
    ).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity on four-word shingles, keeping the lowest id in each cluster."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4, min_percent=80
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors in the full table for each embedding whose id is divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)
