"""Memory-mappable binary token files for training, with Elias-Fano encoded document offsets.

A token store is a directory containing:

- ``NAME.tokens``: the concatenated token ids of consecutive documents, as little-endian unsigned integers, no header.
- ``NAME.index``: ``MAGIC``, one byte for the token id width, and two Elias-Fano sequences: the document boundary
  offsets in the token file, from 0 to its length, and the document ids.
- ``manifest``: a Parquet table with each file's ``name``, ``start`` (its global token offset), ``n_tokens``,
  ``n_documents``, ``first_doc_id`` and ``last_doc_id``.

Each task attempt writes uniquely named files. Spark commits the manifest last, and it lists only files from successful
attempts. An executor failure therefore leaves at most some orphaned files, which readers never open.
"""

from __future__ import annotations

import io
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, substring
from pyspark.sql.pandas.types import from_arrow_schema

from commentlens.llm.corpus import select_texts, with_global_offset
from commentlens.llm.elias_fano import EliasFano
from commentlens.llm.tokenization import (
    EncodedBatch,
    Vocabulary,
    encoder_for,
    pack_ids,
    batch_document_ranges,
)
from commentlens.sources import files
from commentlens.sources.sizes import shuffle_partitions, task_count
from commentlens.sources.workspace import materialize, distribute_library

MAGIC = b"EFTOKENS1"
TOKENS_PER_FILE = 1 << 28
DOCUMENTS_PER_FILE = 1 << 21
TOKENS_PER_BATCH = 1 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "partition": pa.int32(),
        **dict.fromkeys(
            ["start", "n_tokens", "n_documents", "first_doc_id", "last_doc_id"],
            pa.int64(),
        ),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new store in ascending ``doc_id`` order.

    Executors write to ``folder`` through ``pyarrow.fs``, so it must be shared storage: HDFS, an object store or a mount.

    A null or empty text is stored as just ``end_id``, and a document is never split across files. Rows with a duplicate
    ``doc_id`` are all written, ordered by text; rows with a null ``doc_id`` come last. Empty input produces a store
    with an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} holds a token store already.")
    distribute_library(spark)
    sort_keys = [asc_nulls_last("doc_id"), asc("text")]
    # Range partitioning samples its keys to compute boundaries, so include only a prefix of the text in the key.
    partitioned = select_texts(docs).repartitionByRange(
        task_count(docs), sort_keys[0], substring("text", 1, 32)
    )
    write = partial(
        _write_files,
        files.qualify_path(spark, folder),
        vocabulary,
        end_id,
        tokens_per_file,
    )
    manifest = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )
    with_global_offset(manifest).write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the end-of-document token.
    """
    distribute_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    n_tasks = min(
        max(manifest.count(), 1),
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    return manifest.repartitionByRange(n_tasks, "start").mapInArrow(
        partial(_read_files, files.qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for the documents in one token file, for use in a training data loader."""

    def __init__(self, folder: str, name: str):
        self._system, root = files.resolve_executor_path(folder)
        self._tokens_path = f"{root}/{name}.tokens"
        with self._system.open_input_stream(f"{root}/{name}.index") as stream:
            index = io.BytesIO(stream.read())
        if index.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{folder}/{name}.index is not the index of a token file.")
        self.id_type = np.dtype(f"<u{index.read(1)[0]}")
        self.edges = EliasFano.read(index)
        self.doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self.edges.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.ids_between(*self.edges.select([index, index + 1]))

    def find(self, doc_id: int) -> int | None:
        """Return the index of the first document with ``doc_id``, or ``None`` if it is not in this file."""
        index = bisect_left(
            range(self.doc_ids.count),
            doc_id,
            key=lambda rank: self.doc_ids.select([rank])[0],
        )
        return (
            index
            if index < self.doc_ids.count and self.doc_ids.select([index])[0] == doc_id
            else None
        )

    def ids_between(self, start: int, end: int) -> np.ndarray:
        itemsize = self.id_type.itemsize
        with self._system.open_input_file(self._tokens_path) as file:
            return np.frombuffer(
                file.read_at(itemsize * (end - start), itemsize * start),
                self.id_type,
                end - start,
            )


def _write_files(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_tokens = min(tokens_per_file, TOKENS_PER_BATCH)
    partition_id = TaskContext.get().partitionId()
    start = 0
    encoded_batches = chain.from_iterable(
        encoder_for(vocabulary).runs(batch, end_id, batch_tokens) for batch in batches
    )
    for first_batch in encoded_batches:
        name = f"tokens-{partition_id:06d}-{start:013d}-{uuid.uuid4().hex}"
        stats = _write_file(
            folder, name, chain([first_batch], encoded_batches), tokens_per_file
        )
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "partition": partition_id, "start": start, **stats}],
            _MANIFEST_SCHEMA,
        )
        start += stats["n_tokens"]


def _write_file(
    folder: str,
    name: str,
    encoded_batches: Iterator[EncodedBatch],
    tokens_per_file: int,
) -> dict:
    """Write batches until the file reaches its token or document limit, and return its manifest statistics."""
    filesystem, root = files.resolve_executor_path(folder)
    filesystem.create_dir(root)
    doc_ids = []
    lengths = [[0]]
    n_tokens = 0
    n_documents = 0
    with filesystem.open_output_stream(f"{root}/{name}.tokens") as token_stream:
        for batch_doc_ids, ids, offsets in encoded_batches:
            token_stream.write(pa.py_buffer(ids))
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            n_tokens, n_documents = n_tokens + len(ids), n_documents + len(
                batch_doc_ids
            )
            if n_tokens >= tokens_per_file or n_documents >= DOCUMENTS_PER_FILE:
                break
    non_null_doc_ids = np.concatenate(doc_ids)
    with filesystem.open_output_stream(f"{root}/{name}.index") as index_stream:
        index_stream.write(MAGIC + bytes([ids.itemsize]))
        index_stream.write(
            EliasFano.encode(np.cumsum(np.concatenate(lengths))).to_bytes()
        )
        index_stream.write(EliasFano.encode(non_null_doc_ids).to_bytes())
    first, last = (
        non_null_doc_ids[[0, -1]].tolist() if len(non_null_doc_ids) else (None, None)
    )
    return {
        "n_tokens": n_tokens,
        "n_documents": n_documents,
        "first_doc_id": first,
        "last_doc_id": last,
    }


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = TokenFile(folder, entry["name"])
        for indices in np.array_split(np.arange(len(file)), 1 + len(file) // 65_536):
            offsets = file.edges.select(np.append(indices, indices[-1] + 1))
            non_null_doc_ids = pa.array(
                file.doc_ids.select(indices[indices < file.doc_ids.count])
            )
            doc_ids = pa.concat_arrays(
                [
                    non_null_doc_ids,
                    pa.nulls(len(indices) - len(non_null_doc_ids), pa.int64()),
                ]
            )
            for start, stop in batch_document_ranges(offsets, TOKENS_PER_BATCH):
                batch_offsets = offsets[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": entry["start"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": pack_ids(
                            file.ids_between(batch_offsets[0], batch_offsets[-1]),
                            batch_offsets - batch_offsets[0],
                        ),
                    }
                )
