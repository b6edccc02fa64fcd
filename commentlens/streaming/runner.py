"""Helpers for reading file streams and writing streaming queries to a ``SavedTable``."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commentlens.sources import files
from commentlens.sources.csv_files import Source
from commentlens.sources.tables import SavedTable, union_sources


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, processing the oldest files first.

    ``files_per_batch`` limits the work between checkpoints. By default, a micro-batch reads all available files.
    """
    return _read_file_stream(spark, "parquet", schema, path, files_per_batch)


def stream_csv_file_paths(
    spark: SparkSession, sources: Sequence[Source], files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``uri`` and ``lang`` of each new CSV file in ``sources`` without reading its content."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return union_sources(
        _read_file_stream(spark, "binaryFile", schema, path, files_per_batch).select(
            col("_metadata.file_path").alias("uri"), lit(lang).alias("lang")
        )
        for path, lang in sources
    )


def _read_file_stream(
    spark: SparkSession,
    file_format: str,
    schema: str,
    path: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file stream source requires a folder or glob, so convert a single file path to a glob pattern.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.load(path)


def get_batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Build an idempotency tag from the query and batch IDs, stable across restarts and equivalent checkpoint paths."""
    return f"{json.loads(files.read_text(spark, f'{checkpoint}/metadata'))['id']}#{batch_id}"


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``5 minutes``), or processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_upserts(
    agg_df: DataFrame,
    key: Sequence[str],
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the updated groups of a streaming aggregation into a table.

    Rows contain full aggregate values rather than increments, so replaying a micro-batch is idempotent.
    """
    table = SavedTable(agg_df.sparkSession, output)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, key)
    )
    return start(writer, checkpoint, interval)
