"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-length chunks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from commentlens.llm.corpus import prepare_workers, select_texts, with_global_offset
from commentlens.llm.tokenization import Vocabulary, encoder_for, pack_ids
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.sources.workspace import materialize

SEQUENCES_PER_BLOCK = 32

# Blocks are large values, and by default Parquet would write 100 of them to a page before checking its size.
_SMALL_PAGES = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_BLOCKS = "partition int, start bigint, n_tokens bigint, ids binary, doc_ids array<bigint>, edges array<bigint>"
_WINDOWS = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 4096,
    pad_id: int = 0,
) -> DataFrame:
    """Return packed sequences: ``sequence_id`` (0-based), ``n_tokens`` (excluding padding), ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``pieces`` lists the document spans in order, each with its
    ``doc_id``, the document's total ``doc_tokens``, its ``start`` in the document, its ``length`` and its ``offset``
    in the sequence. Only the last sequence can be partial, and it is padded unless its length is a power of two.

    The first pass tokenizes each text once, appends the EOS token ``end_id`` and materializes blocks of documents with
    partition-local offsets. Prefix sums of the partition totals convert these to global offsets, and the second pass
    splits the blocks within their partitions. Only sequences that span a block boundary are shuffled. Documents are
    packed in read order.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Duplicate rows are each
    packed, a null ``doc_id`` stays null in its pieces, and empty input returns no rows. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    prepare_workers(docs.sparkSession)
    encode = partial(
        _encode_blocks, vocabulary, end_id, SEQUENCES_PER_BLOCK * sequence_length
    )
    blocks = with_global_offset(
        materialize(
            repartition_if_needed(select_texts(docs)).mapInArrow(encode, _BLOCKS),
            **_SMALL_PAGES,
        )
    )
    full_sequences = blocks.mapInArrow(
        partial(_split_blocks, sequence_length, True), _WINDOWS
    )
    fragments = blocks.mapInArrow(
        partial(_split_blocks, sequence_length, False), _WINDOWS
    )
    return full_sequences.unionByName(
        _merge_fragments(fragments, sequence_length, pad_id)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's token ``ids``."""
    return sequences.select("sequence_id", "ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "substring(ids, int(4 * offset + 1), int(4 * length)) AS ids",
    )


def _encode_blocks(
    vocabulary: Vocabulary,
    end_id: int,
    tokens_per_block: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    token_offset = 0
    for batch in batches:
        for doc_ids, token_ids, doc_offsets in encoder_for(vocabulary).runs(
            batch, end_id, tokens_per_block
        ):
            yield pa.record_batch(
                {
                    "partition": partition_id,
                    "start": [token_offset],
                    "n_tokens": [len(token_ids)],
                    "ids": [token_ids.tobytes()],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "edges": [doc_offsets],
                }
            )
            token_offset += len(token_ids)


def _split_blocks(
    length: int, wants_full: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's full sequences if ``wants_full``, otherwise its leading and trailing fragments."""
    for batch in batches:
        for block in batch.to_struct_array():
            start = block["start"].as_py()
            end = start + block["n_tokens"].as_py()
            aligned_start = min(start + -start % length, end)
            aligned_end = max(end - end % length, aligned_start)
            ranges = (
                [(aligned_start, aligned_end)]
                if wants_full
                else [(start, aligned_start), (aligned_end, end)]
            )
            yield from (
                _slice_windows(block, low, high, length)
                for low, high in ranges
                if low < high
            )


def _slice_windows(
    block: pa.StructScalar, low: int, high: int, length: int
) -> pa.RecordBatch:
    """Split a block's tokens in the global range ``[low, high)`` into windows and record the document boundaries."""
    start = block["start"].as_py()
    data = block["ids"].as_buffer()
    token_ids = np.frombuffer(data, f"<u{len(data) // block['n_tokens'].as_py()}")
    doc_offsets = start + block["edges"].values.to_numpy()
    window_offsets = np.append(np.arange(low, high, length), high)
    piece_offsets = np.union1d(window_offsets, doc_offsets.clip(low, high))
    doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": block["doc_ids"].values.take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "offset": piece_offsets[:-1] % length,
        }
    )
    return pa.record_batch(
        {
            "sequence_id": window_offsets[:-1] // length,
            "n_tokens": np.diff(window_offsets),
            "ids": pack_ids(token_ids, window_offsets - start),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_offsets, window_offsets), pieces.to_struct_array()
            ),
        }
    )


def _merge_fragments(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate the fragments of each sequence. Each group holds at most ``length`` tokens."""
    fragment = struct(col("pieces")[0]["offset"].alias("offset"), "ids", "pieces")
    sequences = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(fragment)).alias("parts"),
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_ids = rpad(token_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
        flatten("parts.pieces").alias("pieces"),
    )
