"""Saved tables, the shared folder, and the jobs that maintain tables."""

import random
import shutil
from urllib.parse import unquote

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from commentlens.jobs import maintenance
from commentlens.plans.collection_sql import MERGE_COMMENT_FETCHES
from commentlens.sources import tables, word_lists, workspace
from commentlens.sources.dataset import load, table_path
from commentlens.sources.tables import MARKER, SavedTable, read_table
from tests.helpers import assert_rows_equal, collect_column, run_duckdb_query


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, f"{tmp_path}/table")


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def content(table):
    return sorted(map(tuple, read_table(table.spark, table.path).collect()))


def read_as_external_reader(table):
    """Read the table as plain Parquet, bypassing SavedTable, and check that Spark and pandas agree."""
    spark_rows = sorted(
        map(
            tuple, table.spark.read.parquet(table.path).select("key", "value").collect()
        )
    )
    assert spark_rows == sorted(
        pd.read_parquet(table.path)[["key", "value"]].itertuples(index=False)
    )
    return spark_rows


def test_missing_table_error_includes_path(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="There is no table at .*table"):
        table.read()


def test_empty_directory_is_not_a_table(spark, tmp_path):
    assert not SavedTable(spark, tmp_path).exists()


def test_replace_hides_superseded_rows_from_all_readers(spark, table, tmp_path):
    create_key_value_df(spark, ("plain", 0)).write.parquet(table.path)
    table.replace(create_key_value_df(spark, ("01", 1), ("02", 2)), partition_by="key")
    assert content(table) == [("01", 1), ("02", 2)]
    table.replace(create_key_value_df(spark, ("b", 3)), partition_by="key")
    assert content(table) == read_as_external_reader(table) == [("b", 3)]
    assert len(list((tmp_path / "table" / "_superseded").iterdir())) == 2
    assert table.replace(create_key_value_df(spark), partition_by="key").columns == [
        "key",
        "value",
    ]
    assert content(table) == read_as_external_reader(table) == []


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.append(create_key_value_df(spark, ("a", 1)))
    failing_df = create_key_value_df(spark, ("b", 2), ("c", 0)).withColumn(
        "value", expr("if(value = 0, raise_error('stop'), value)")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    table.append(create_key_value_df(spark, ("d", 4)))
    assert content(table) == read_as_external_reader(table) == [("a", 1), ("d", 4)]


def test_save_interrupted_before_commit_marker_is_not_visible(spark, table, tmp_path):
    table.append(create_key_value_df(spark, ("a", 1)))
    table_dir = tmp_path / "table"
    shutil.copytree(
        table_dir / "save=00000001",
        table_dir / "_save-00000002",
        ignore=shutil.ignore_patterns(MARKER),
    )
    assert content(table) == read_as_external_reader(table) == [("a", 1)]


def test_save_interrupted_after_commit_marker_is_published_later(
    spark, table, monkeypatch
):
    table.append(create_key_value_df(spark, ("a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(SavedTable, "publish", lambda _: [])
        table.replace(create_key_value_df(spark, ("b", 2)))
    assert (content(table), read_as_external_reader(table)) == ([("b", 2)], [("a", 1)])
    SavedTable(spark, table.path).publish()
    assert read_as_external_reader(table) == [("b", 2)]


def test_appends_over_limit_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    for batch_id in range(5):
        table.append(create_key_value_df(spark, ("a", batch_id)), tag=batch_id)
    assert (len(table.folders()), table.last_tag()) == (2, 4)
    assert (
        content(table)
        == read_as_external_reader(table)
        == [("a", batch_id) for batch_id in range(5)]
    )


def test_append_to_plain_parquet_supports_schema_evolution(spark, table):
    create_key_value_df(spark, ("a", 1)).write.parquet(table.path)
    table.append(
        create_key_value_df(spark, ("b", 2)).selectExpr(
            "true AS flag", "bigint(value) AS value", "key"
        )
    )
    assert content(table) == [("a", 1, None), ("b", 2, True)]


def test_rejects_single_file_as_output_path(spark, tmp_path):
    (tmp_path / "labels.parquet").write_text("kept")
    with pytest.raises(ValueError, match="single file"):
        SavedTable(spark, tmp_path / "labels.parquet").replace(
            create_key_value_df(spark)
        )
    assert (tmp_path / "labels.parquet").read_text() == "kept"


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, table):
    rng = random.Random(0)
    expected = {}
    folder_counts = []
    for batch_id in range(8):
        updates = {
            key: [(key, batch_id)] * rng.randint(1, 2)
            for key in rng.sample("abcdef", 3)
        }
        table.upsert(
            create_key_value_df(
                spark, *(row for rows in updates.values() for row in rows)
            ),
            ["key"],
            tag=str(batch_id),
        )
        expected.update(updates)
        assert content(table) == sorted(
            row for rows in expected.values() for row in rows
        )
        assert SavedTable(spark, table.path).last_tag() == str(batch_id)
        folder_counts.append(len(table.folders()))
    assert 1 < max(folder_counts) < 5


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING) in unquote(file)


def test_cluster_requires_shared_folder_config(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.get_shared_folder(spark)


def test_oversized_word_list_is_rejected_not_truncated(spark):
    with pytest.raises(ValueError, match="more than 50,000"):
        word_lists.collect_stop_words(
            spark.range(50_001).selectExpr("'en' AS lang", "string(id) AS word")
        )


def test_upsert_fetches_is_order_independent_and_idempotent(spark, awkward_dir, table):
    fetches_df = load(spark, awkward_dir, "raw_comments")
    for bucket in (2, 0, 3, 0, 1):
        maintenance.upsert_fetches(
            table, fetches_df.where(f"pmod(hash(row_no), 4) = {bucket}")
        )
    assert_rows_equal(
        table.read().drop("published_at"),
        run_duckdb_query(awkward_dir, MERGE_COMMENT_FETCHES),
    )


def test_sort_comments_preserves_global_order_across_files(
    spark, awkward_dir, tmp_path, at_scale
):
    comments_df = load(spark, awkward_dir, "raw_comments")
    sorted_df = maintenance.sort_comments(comments_df, str(tmp_path))
    files = sorted(sorted_df.inputFiles())
    assert len(files) > 1 and set(comments_df.columns) < set(sorted_df.columns)
    written_row_nos = [
        row_no
        for file in files
        for row_no in collect_column(spark.read.parquet(file), "row_no")
    ]
    assert written_row_nos == collect_column(sorted_df.orderBy("place"), "row_no")


def test_every_comment_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    comments_df = read_table(spark, table_path(awkward_dir, "raw_comments"))
    valid_df, quarantined_df = maintenance.validate_comments(
        comments_df, str(tmp_path)
    ).values()
    assert {folder.name for folder in tmp_path.glob("*/status=*")} == {
        "status=valid",
        "status=quarantine",
    }
    assert_rows_equal(
        valid_df.unionByName(quarantined_df.drop("problems")),
        comments_df.toArrow().to_pylist(),
    )
    with pytest.raises(ValueError, match="lacks the column.* like_count"):
        maintenance.validate_comments(comments_df.drop("like_count"), str(tmp_path))
