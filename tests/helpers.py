"""Helpers for comparing Spark results with DuckDB and pure-Python reference results."""

import math
import uuid
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq

from commentlens.sources.dataset import SCHEMAS, table_path


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_group, stages = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_column(df, column):
    return [row[0] for row in df.select(column).collect()]


def evaluate_expression(spark, column_fn, texts):
    """Apply ``column_fn`` to a string column of ``texts`` and return the results in input order."""
    return collect_column(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        column_fn("text"),
    )


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_rows_equal(df, expected):
    """Assert that the rows of ``df`` match the expected dicts, ignoring order and comparing floats with a tolerance."""
    assert_arrow_rows_equal(df.toArrow(), expected)


def assert_arrow_rows_equal(table, expected):
    columns = table.column_names
    assert all(set(row) == set(columns) for row in expected), (
        columns,
        list(expected[0]),
    )
    actual_rows = sorted(
        (list(row.values()) for row in table.to_pylist()), key=_row_sort_key
    )
    expected_rows = sorted(
        ([row[column] for column in columns] for row in expected), key=_row_sort_key
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, left, right)
        ), f"\n{columns}\nfound    {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
