"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write creates a *commit* in a new numbered subfolder. It is staged as ``_save-N``, which Parquet readers ignore,
committed by writing a marker file, and then published as the partition ``save=N``. The commits it replaces move to
``_superseded``. Readers therefore see each current row once, and no data is overwritten or deleted. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, monotonically_increasing_id, rank
from pyspark.sql.types import StructType

from commentlens.session import apply_defaults, run_concurrently
from commentlens.sources import files

MARKER = "_save.json"
SAVE_FOLDERS = "{save=,_save-}[0-9]*"
MAX_APPENDS = 32
_SAVE_NO = "_save_no"


def read_table(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a ``SavedTable`` or plain Parquet, raising a clear error if the table or a required column is missing."""
    return require_columns(
        SavedTable(apply_defaults(spark), path).read(), required, f"The table at {path}"
    )


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Replace several tables concurrently, each under its name in ``folder``, and read them back."""

    def replace_table(name: str) -> DataFrame:
        return SavedTable(tables[name].sparkSession, f"{folder}/{name}").replace(
            tables[name]
        )

    return dict(zip(tables, run_concurrently(replace_table, list(tables))))


def require_columns(
    rows: DataFrame, required: Sequence[str], description: str
) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``ValueError`` listing any missing ``required`` columns."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(
            f"{description} lacks the column(s) {', '.join(missing)}; it has {', '.join(rows.columns)}."
        )
    return rows


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_row_no(rows: DataFrame) -> DataFrame:
    """Add a non-consecutive ``row_no`` tiebreaker in load order, if missing. Call this directly after reading."""
    return (
        rows
        if "row_no" in rows.columns
        else rows.withColumn("row_no", monotonically_increasing_id())
    )


def next_commit_number(spark: SparkSession, path: str) -> int:
    """Return the next commit number under ``path``. Numbers of aborted writes are not reused."""
    if files.is_file(spark, path):
        raise ValueError(
            f"{path} is a single file. Put it in a folder and name that folder as the output."
        )
    return (
        max(
            map(_parse_commit_number, files.glob(spark, f"{path}/{SAVE_FOLDERS}")),
            default=0,
        )
        + 1
    )


def _parse_commit_number(folder: str) -> int:
    return int(re.search(r"\d+$", folder)[0])


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


@dataclass(frozen=True)
class _Commit:
    folder: str
    mode: str
    schema: str
    key: list[str]
    partition_by: str | None
    tag: Any
    n_bytes: int


class SavedTable:
    """A table stored as a folder of commits. Existing plain Parquet files in the folder are its initial data.

    Upserts are merge-on-read: ``read`` applies them, while external readers do not see them until the table is
    compacted. Rows appended after an upsert must have new keys.

    A write may include a ``tag``, any JSON value that identifies its input. After a restart, use ``last_tag`` to check
    whether that input was already committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._adopted = f"{self.path}/save={0:08d}"
        self._markers: dict[int, dict] = {}

    def exists(self) -> bool:
        has_content = self._current_saves() or self._plain_entries()
        return bool(has_content) or files.is_file(self.spark, self.path)

    def last_tag(self) -> Any:
        commits = self._current_saves()
        return commits[-1].tag if commits else None

    def folders(self) -> list[str]:
        """Return the folders of the active commits. All other subfolders may be archived or deleted."""
        return [commit.folder for commit in self._current_saves()]

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid until the table is replaced or compacted."""
        commits = self._current_saves()
        dfs = self._read_saves(
            [commit for commit in commits if commit.mode == "replace"]
        ) or [
            self.spark.read.options(**options).parquet(*paths)
            for paths, options in self._plain_sources()
        ]
        dfs += self._read_saves(
            [commit for commit in commits if commit.mode == "append"]
        )
        if not dfs:
            raise FileNotFoundError(
                f"There is no table at {self.path}. Run the job that writes it first."
            )
        upserts = [commit for commit in commits if commit.mode == "upsert"]
        return (
            self._apply_upserts(union_sources(dfs), upserts)
            if upserts
            else union_sources(dfs)
        )

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, tag: Any = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the new snapshot."""
        self._save(rows, "replace", partition_by, tag)
        return self.read()

    def append(
        self, rows: DataFrame, partition_by: str | None = None, tag: Any = None
    ) -> None:
        """Append ``rows``, whose columns may differ from those of earlier commits.

        Compaction runs when more than ``MAX_APPENDS`` delta commits together exceed 10% of the base commit's size.
        """
        base, *deltas = self._save(rows, "append", partition_by, tag)
        if (
            len(deltas) > MAX_APPENDS
            and 10 * sum(commit.n_bytes for commit in deltas) > base.n_bytes
        ):
            self.compact()

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: str | None = None,
        tag: Any = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same non-null ``key``.

        Only the changed rows are written, as a delta commit. Compaction runs when the earlier deltas together
        exceed the base commit's size, or when there are more than ``MAX_APPENDS`` deltas.
        """
        base, *deltas = self._save(
            rows, "upsert" if self.exists() else "replace", partition_by, tag, key
        )
        if (
            len(deltas) > MAX_APPENDS
            or sum(commit.n_bytes for commit in deltas[:-1]) > base.n_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the active commits as a single commit."""
        commits = self._current_saves()
        if len(commits) > 1:
            self._save(
                self.read(), "replace", commits[-1].partition_by, commits[-1].tag
            )

    def publish(self) -> list[_Commit]:
        """Expose active non-upsert commits to external readers and return all active commits. Runs after every write.

        Superseded data is hidden before new data is exposed. If interrupted, the next call completes the operation.
        """
        commits = self._current_saves()
        if not commits:
            return []
        for entry in self._plain_entries():
            files.rename(self.spark, entry, f"{self._adopted}/{_basename(entry)}")
        if commits[0].mode == "replace":
            for folder in files.glob(self.spark, f"{self.path}/{SAVE_FOLDERS}"):
                if _parse_commit_number(folder) < _parse_commit_number(
                    commits[0].folder
                ):
                    files.rename(
                        self.spark,
                        folder,
                        f"{self.path}/_superseded/{_basename(folder)}",
                    )
        for commit in commits:
            if commit.mode != "upsert" and _basename(commit.folder).startswith("_"):
                files.rename(
                    self.spark,
                    commit.folder,
                    f"{self.path}/save={_parse_commit_number(commit.folder):08d}",
                )
        return commits

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        partition_by: str | None,
        tag: Any,
        key: Sequence[str] = (),
    ) -> list[_Commit]:
        commit_no = next_commit_number(self.spark, self.path)
        folder = f"{self.path}/_save-{commit_no:08d}"
        if mode == "upsert":
            rows = rows.withColumn(_SAVE_NO, lit(commit_no))
        rows.write.parquet(folder, partitionBy=partition_by)
        if (
            mode == "replace"
            and partition_by
            and not files.exists(self.spark, f"{folder}/*=*")
        ):
            # An empty partitioned write creates no data files. Add an empty one so external readers can infer the schema.
            self.spark.createDataFrame([], rows.schema).limit(0).write.parquet(
                folder, mode="append"
            )
        metadata = {
            "mode": mode,
            "schema": rows.schema.json(),
            "key": list(key),
            "partition_by": partition_by,
        }
        marker = {
            **metadata,
            "tag": tag,
            "n_bytes": files.size_in_bytes(self.spark, folder),
        }
        files.create_file_atomically(
            self.spark, f"{folder}/{MARKER}", json.dumps(marker).encode()
        )
        return self.publish()

    def _current_saves(self) -> list[_Commit]:
        """Return the active commits (the latest replace and all later commits), oldest first."""
        markers = files.glob(self.spark, f"{self.path}/{SAVE_FOLDERS}/{MARKER}")
        commits = []
        for folder in sorted(
            (marker.removesuffix(f"/{MARKER}") for marker in markers),
            key=_parse_commit_number,
            reverse=True,
        ):
            commit_no = _parse_commit_number(folder)
            if commit_no not in self._markers:
                self._markers[commit_no] = json.loads(
                    files.read_text(self.spark, f"{folder}/{MARKER}")
                )
            commits.append(_Commit(folder, **self._markers[commit_no]))
            if commits[-1].mode == "replace":
                break
        return commits[::-1]

    def _read_saves(self, commits: Sequence[_Commit]) -> list[DataFrame]:
        """Read published commits with the same schema and partitioning in a single scan.

        Unpublished commits are not partitions of a common base path, so each is read separately.
        """
        folders_by_layout = defaultdict(list)
        for commit in commits:
            base_path = (
                commit.folder if _basename(commit.folder).startswith("_") else self.path
            )
            folders_by_layout[commit.schema, commit.partition_by, base_path].append(
                commit.folder
            )
        dfs = []
        for (schema_json, _, base_path), folders in folders_by_layout.items():
            schema = StructType.fromJson(json.loads(schema_json))
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*folders)
            )
            dfs.append(
                df.select(*(f"`{name.replace('`', '``')}`" for name in schema.names))
            )
        return dfs

    def _plain_entries(self) -> list[str]:
        entries = files.glob(self.spark, f"{self.path}/{{*.parquet,*=*}}")
        return [
            entry
            for entry in dict.fromkeys(entries)
            if not _basename(entry).startswith(("save=", ".", "_"))
        ]

    def _plain_sources(self) -> list[tuple[list[str], dict]]:
        """Return paths and reader options for externally written files. The first commit moves them to ``save=0``."""
        if not files.exists(self.spark, f"{self.path}/{SAVE_FOLDERS}"):
            return [([self.path], {})] if files.exists(self.spark, self.path) else []
        sources = [
            (self._plain_entries(), {"basePath": self.path}),
            (files.glob(self.spark, self._adopted), {}),
        ]
        return [(paths, options) for paths, options in sources if paths]

    def _apply_upserts(self, rows: DataFrame, upserts: Sequence[_Commit]) -> DataFrame:
        key = upserts[-1].key
        updates = union_sources(self._read_saves(upserts))
        unchanged = rows.join(updates.select(*key), key, "left_anti")
        if len(upserts) > 1:
            recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc(_SAVE_NO)))
            updates = updates.withColumn(_SAVE_NO, recency_rank).filter(
                f"{_SAVE_NO} = 1"
            )
        return union_sources([updates.drop(_SAVE_NO), unchanged])
