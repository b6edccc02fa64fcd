"""Storage shared by all executors, used for results and intermediate tables that must survive executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from commentlens.session import is_local
from commentlens.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Write options for text-heavy scratch tables. Small row groups keep even small files splittable across many tasks.
COMPACT = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

_scratch_folders: dict[tuple[SparkContext, str], str] = {}
_contexts_with_library: set[SparkContext] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a one-machine session may do without the setting."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="commentlens-")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder. What is written there stays after the application ends."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    cache_key = (spark.sparkContext, get_shared_folder(spark))
    if cache_key not in _scratch_folders:
        folder = new_folder_path(spark, "scratch")
        files.make_temporary_folder(spark, folder)
        _scratch_folders[cache_key] = folder
    return f"{_scratch_folders[cache_key]}/{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and providing size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    is_zip_import = not package_dir.is_dir()
    if is_zip_import or spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark)}.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)
