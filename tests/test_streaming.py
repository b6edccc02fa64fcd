"""Test that streaming output is unaffected by micro-batch boundaries or by restarts that replay a batch."""

import os
import re

import pyarrow.parquet as pq
import pytest
from commentlens.operators.answers import best_answers
from commentlens.plans import streams_sql
from commentlens.plans.inputs import load_offline_model
from commentlens.sources.dataset import SCHEMAS, load, table_path
from commentlens.sources.tables import SavedTable, read_table
from commentlens.streaming import comments, labels
from commentlens.streaming.runner import read_parquet_stream
from tests.fake_models import SpyModel
from tests.helpers import (
    assert_rows_equal,
    collect_column,
    get_executed_plan,
    collect_rows,
    run_duckdb_query,
)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Return a function that streams a table as four files, restarts halfway, and returns the output path.

    Simulates a failure after the second batch is written but before its checkpoint commit, so that batch runs twice.
    The restart adds a trailing slash to the checkpoint path.
    """

    def run_with_restart(table, start_query, order="ascending"):
        arrow_table = pq.read_table(table_path(awkward_dir, table))
        arrow_table = arrow_table.sort_by([(arrow_table.column_names[0], order)])
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        checkpoint_dir = tmp_path / "checkpoint"
        input_dir.mkdir()
        rows_per_file = len(arrow_table) // 4 + 1
        for parts in ((0, 1), (2, 3)):
            for part in parts:
                pq.write_table(
                    arrow_table.slice(part * rows_per_file, rows_per_file),
                    input_dir / f"{part}.parquet",
                )
                os.utime(input_dir / f"{part}.parquet", (1_000 + part, 1_000 + part))
            stream_df = read_parquet_stream(
                spark, str(input_dir), SCHEMAS[table], files_per_batch=1
            )
            query = start_query(
                stream_df, str(output_dir), str(checkpoint_dir) + "/" * (0 not in parts)
            )
            query.awaitTermination()
            for filename in ("1", ".1.crc"):
                (checkpoint_dir / "commits" / filename).unlink()
        assert [progress["batchId"] for progress in query.recentProgress] == [1, 2, 3]
        return str(output_dir)

    return run_with_restart


def assert_matches_sql(df, data_dir, sql):
    expected = run_duckdb_query(data_dir, sql)
    assert_rows_equal(df.select(*expected[0]), expected)


def test_new_comments_are_labeled_exactly_once(spark, awkward_dir, replay):
    model = SpyModel(load_offline_model(spark, awkward_dir))
    existing_labels = load(spark, awkward_dir, "labeled_comments")
    output_dir = replay(
        "raw_comments",
        lambda df, *paths: comments.classify_new_comments(
            df, model, *paths, existing_labels
        ),
    )
    assert_matches_sql(
        read_table(spark, output_dir),
        awkward_dir,
        streams_sql.STREAM_CLASSIFY_NEW_COMMENTS,
    )
    assert model.row_numbers() == sorted(
        collect_column(read_table(spark, output_dir), "row_no")
    )


def test_keeps_first_row_per_comment_when_files_arrive_out_of_order(
    spark, awkward_dir, replay
):
    model = load_offline_model(spark, awkward_dir)
    existing_labels = load(spark, awkward_dir, "labeled_comments")

    def start_query(df, *paths):
        return comments.classify_new_comments(df, model, *paths, existing_labels)

    table = SavedTable(spark, replay("raw_comments", start_query, "descending"))
    assert_matches_sql(
        table.read(), awkward_dir, streams_sql.STREAM_CLASSIFY_NEW_COMMENTS
    )

    key_df = spark.createDataFrame([table.read().select("comment_id").first()])
    matched_df = comments._read_rows_for_keys(table, key_df, "comment_id")
    assert matched_df.count() == 1 and re.search(
        r"PartitionFilters: \[[^]]*key_part", get_executed_plan(matched_df)
    )


def test_best_answers(spark, awkward_dir, replay):
    output_dir = replay("batch_replies", labels.track_best_answers)
    assert_rows_equal(
        read_table(spark, output_dir),
        collect_rows(best_answers(load(spark, awkward_dir, "batch_replies"))),
    )


@pytest.mark.parametrize(
    ("table", "start", "sql"),
    [
        ("raw_comments", comments.track_top_comments, streams_sql.STREAM_TOP_COMMENTS),
        (
            "labeled_comments",
            labels.track_monthly_share,
            streams_sql.STREAM_MONTHLY_AI_SHARE,
        ),
        (
            "labeled_comments",
            labels.track_weekly_topics,
            streams_sql.STREAM_WEEKLY_TOPIC_COUNTS,
        ),
    ],
    ids=["top_comments", "monthly_share", "weekly_topics"],
)
def test_tracked_tables(spark, awkward_dir, replay, table, start, sql):
    assert_matches_sql(read_table(spark, replay(table, start)), awkward_dir, sql)
