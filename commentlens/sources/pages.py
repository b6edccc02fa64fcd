"""Write HTML rendered on the executors. Each report goes to a new ``save=N`` folder, committed by a marker file."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from commentlens.functions.html import PAGE_END, PAGE_START, SECTION_END
from commentlens.sources import files
from commentlens.sources.tables import SAVE_FOLDERS, next_commit_number
from commentlens.sources.workspace import new_scratch_path, distribute_library

_COMMIT_MARKER = "_pages.json"


def write_page(fragments: DataFrame, path: str) -> list[str]:
    """Write the ``html`` column in ``block`` order as a single page of any size and return its path in a list.

    Executors write the blocks in parallel, then the driver concatenates them in bounded memory.
    """
    spark = fragments.sparkSession
    folder = _new_report_path(spark, path)
    staging_dir = new_scratch_path(spark)
    fragments.write.option("maxRecordsPerFile", 0).partitionBy("block").text(
        staging_dir, compression="none"
    )
    block_paths = {
        int(re.findall(r"/block=(\d+)/", part)[-1]): part
        for part in files.glob(spark, f"{staging_dir}/*/part-*")
    }
    return _commit_single_page(
        spark, folder, [block_paths[block_no] for block_no in sorted(block_paths)]
    )


def write_pages(fragments: DataFrame, path: str) -> list[str]:
    """Write the ``html`` column as one file per ``page``, numbered from 1, and return the paths in order.

    All fragments of a page must be in the same partition and sorted. Executors write the final files directly.
    """
    spark = fragments.sparkSession
    folder = _new_report_path(spark, path)
    distribute_library(spark)
    n_pages = fragments.mapInArrow(
        partial(_write_partition_pages, files.qualify_path(spark, folder)),
        "page bigint",
    ).count()
    return (
        _commit_report(spark, folder, n_pages)
        if n_pages
        else _commit_single_page(spark, folder, [])
    )


def list_latest_pages(spark: SparkSession, path: str) -> list[str]:
    """Return the page paths, in order, of the latest committed report under ``path``."""
    markers = files.glob(spark, f"{path}/{SAVE_FOLDERS}/{_COMMIT_MARKER}")
    if not markers:
        raise FileNotFoundError(f"There is no report at {path}.")
    folder = markers[-1].removesuffix(f"/{_COMMIT_MARKER}")
    n_pages = json.loads(files.read_text(spark, markers[-1]))
    return [f"{folder}/{_page_file_name(page_no)}" for page_no in range(1, n_pages + 1)]


def _new_report_path(spark: SparkSession, path: str) -> str:
    return f"{path}/save={next_commit_number(spark, path):08d}"


def _commit_single_page(
    spark: SparkSession, folder: str, part_paths: list[str]
) -> list[str]:
    footer = SECTION_END + PAGE_END if part_paths else PAGE_END
    files.concatenate_files(
        spark,
        f"{folder}/{_page_file_name(1)}",
        PAGE_START.encode(),
        part_paths,
        footer.encode(),
    )
    return _commit_report(spark, folder, 1)


def _commit_report(spark: SparkSession, folder: str, n_pages: int) -> list[str]:
    files.create_file_atomically(
        spark, f"{folder}/{_COMMIT_MARKER}", json.dumps(n_pages).encode()
    )
    return list_latest_pages(spark, folder.rpartition("/")[0])


def _write_partition_pages(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each page to a temporary file and rename it when complete, so task retries are idempotent."""
    fs, root = files.resolve_executor_path(folder)
    fs.create_dir(root)
    for page_no, fragments in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("page")
    ):
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(
                (
                    PAGE_START
                    + "\n".join(map(itemgetter("html"), fragments))
                    + PAGE_END
                ).encode()
            )
        fs.move(temp_path, f"{root}/{_page_file_name(page_no)}")
        yield pa.record_batch({"page": [page_no]})


def _page_file_name(page_no: int) -> str:
    return f"page-{page_no:08d}.html"
