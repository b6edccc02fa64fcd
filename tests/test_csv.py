"""Tests for CSV sources and malformed exports. The files are synthetic, and many are deliberately corrupted."""

import csv
import io
import random

import pytest
from commentlens.jobs.maintenance import audit_exports
from commentlens.operators import exports
from commentlens.plans import collection
from commentlens.sources.dataset import SCHEMAS
from commentlens.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_column, settings, read_table_rows

VALUES = [
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "x\ny",
    "x\r\ny\r",
    "\\",
    "12",
    "-3.0",
    "1.2K",
    "9" * 19,
]


def test_export_parsing_and_audit_match_brute_force(spark, sample_dir):
    files = read_table_rows(sample_dir, "comment_exports")
    expected_comments = [
        row for file in files for row in brute_force.parse_exported_comments(file)
    ]
    assert_rows_equal(
        collection.read_comment_exports(spark, sample_dir), expected_comments
    )
    assert_rows_equal(
        collection.export_load_audit(spark, sample_dir),
        [brute_force.audit_export(file) for file in files],
    )


def test_parses_large_field_and_unescaped_quotes(spark):
    large_field = 'a "b",\n' * 100_000
    content = (
        'text,like_count\n"'
        + large_field.replace('"', '""')
        + '",1\n5" disk,2\n"half"way,3\n'
    )
    records_df = exports.split_records(
        spark.createDataFrame([("f", "en", content)], SCHEMAS["comment_exports"])
    )
    assert collect_column(
        exports.parse_comments(records_df).orderBy("like_count"), "text"
    ) == [large_field, '5" disk', "halfway"]


def test_malformed_records_are_quarantined(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("f", "en", 'text\nfine\none,two\n"open\nend')], SCHEMAS["comment_exports"]
    )
    audit_exports(files_df, str(tmp_path))
    quarantined_rows = sorted(map(tuple, read_table(spark, tmp_path).collect()))
    assert quarantined_rows == [
        ("f", "en", 2, "too_long", "one,two"),
        ("f", "en", 3, "unclosed", '"open\nend'),
    ]
