"""Load malformed CSV files with inconsistent headers, and audit every record.

The input has one row per file: ``file_name``, ``source_lang`` and ``csv_text``. Parsing follows the same rules as
for files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commentlens.sources.csv_files import COMMENT_COLUMNS
from commentlens.sources.csv_records import field, records_of_texts, with_fields
from commentlens.sources.sizes import input_bytes, task_count

# Spark's size limit for a single value.
_MAX_FILE_BYTES = 2**31


def split_records(exports: DataFrame) -> DataFrame:
    """Split each file into one row per data record, with its ``fields`` and ``skip_reason``.

    ``skip_reason`` is ``unclosed``, ``too_long`` or null. A file without records keeps one row with a null ``record``.
    If one file could exceed a core's share of the input, records are repartitioned before parsing to avoid skew.
    """
    records = records_of_texts(exports.select("file_name", "source_lang", "csv_text"))
    if (
        input_bytes(exports)
        < _MAX_FILE_BYTES * exports.sparkSession.sparkContext.defaultParallelism
    ):
        records = records.repartition(task_count(exports))
    return with_fields(records)


def parse_comments(records: DataFrame) -> DataFrame:
    """Parse valid ``split_records`` rows into typed comments. Fields that are empty, missing or not in the header are null."""
    columns = (field(name, data_type) for name, data_type in COMMENT_COLUMNS.items())
    return records.filter("record IS NOT NULL AND skip_reason IS NULL").select(
        "file_name", "source_lang", *columns
    )


def skipped_records(records: DataFrame) -> DataFrame:
    """Return the skipped ``split_records`` rows with their raw text, record number and skip reason."""
    return records.filter("skip_reason IS NOT NULL").selectExpr(
        "file_name", "source_lang", "record_no", "skip_reason AS reason", "record"
    )


def audit_records(records: DataFrame) -> DataFrame:
    """Count, per file, the ``split_records`` rows that are loaded, null-padded, and skipped for each reason."""
    return records.groupBy("file_name", "source_lang").agg(
        expr("count(record) AS n_records"),
        expr("count(record) - count(skip_reason) AS n_loaded"),
        expr(
            "count_if(skip_reason IS NULL AND array_size(fields) < array_size(header)) AS n_padded"
        ),
        expr("count_if(skip_reason = 'too_long') AS n_too_long"),
        expr("count_if(skip_reason = 'unclosed') AS n_unclosed"),
    )
