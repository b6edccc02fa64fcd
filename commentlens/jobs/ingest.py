"""Incrementally load folders of potentially malformed CSV exports into an append-only table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from commentlens.sources import word_lists
from commentlens.sources.csv_files import (
    COMMENT_COLUMNS,
    CsvFile,
    Source,
    list_files,
    read_records,
)
from commentlens.sources.csv_records import field
from commentlens.sources.tables import SavedTable, union_sources
from commentlens.sources.workspace import materialize

_SOURCE_FILE_KEY = ["source_lang", "file_name"]


def ingest_exports(
    spark: SparkSession, sources: Iterable[Source], output_path: str
) -> DataFrame:
    """Append records from new files to ``output_path`` in a single commit, and return the full table.

    Files are keyed by language and name. Each is parsed with its own header, and malformed records are skipped. Rows
    include ``file_name`` and ``record_no``, and columns beyond the five standard ones are kept as strings.
    """
    table = SavedTable(spark, output_path)
    manifest = SavedTable(spark, f"{output_path}/_loaded_files")
    table.publish()
    files = list_files(spark, sources)
    # Check both: the manifest includes files with no valid records; the table covers a crash between the two commits.
    loaded_dfs = [
        saved_table.read().select(*_SOURCE_FILE_KEY)
        for saved_table in (table, manifest)
        if saved_table.exists()
    ]
    if loaded_dfs:
        new_files_df = _build_file_listing(spark, files).join(
            union_sources(loaded_dfs).distinct(), _SOURCE_FILE_KEY, "left_anti"
        )
        files = [
            CsvFile(*row)
            for row in sorted(new_files_df.select("uri", "source_lang").collect())
        ]
    if files or not loaded_dfs:
        table.append(_rows(materialize(read_records(spark, files).drop("record"))))
        manifest.append(_build_file_listing(spark, files))
    return table.read()


def _build_file_listing(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    schema = pa.struct(dict.fromkeys([*_SOURCE_FILE_KEY, "uri"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_struct_array(
            pa.array([(f.lang, f.name, f.uri) for f in files], schema)
        )
    )


def _rows(records_df: DataFrame) -> DataFrame:
    return records_df.filter("record_no IS NOT NULL AND skip_reason IS NULL").select(
        expr(
            "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name"
        ),
        "record_no",
        "source_lang",
        *(field(name, data_type) for name, data_type in COMMENT_COLUMNS.items()),
        *_extra_columns(records_df),
    )


def _extra_columns(records_df: DataFrame) -> list[Column]:
    """Return non-standard columns from all headers, appending underscores on case-insensitive name collisions."""
    header_names = word_lists.collect_word_list(
        records_df.select(explode("header")).dropna().distinct(), "column"
    )
    used_names = {*_SOURCE_FILE_KEY, "record_no", "save", *COMMENT_COLUMNS}
    columns = []
    for name in sorted(
        {name for (name,) in header_names} - COMMENT_COLUMNS.keys(), key=str.swapcase
    ):
        output_name = name
        while output_name.lower() in used_names:
            output_name += "_"
        used_names.add(output_name.lower())
        columns.append(field(name).alias(output_name))
    return columns
