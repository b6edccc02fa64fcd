"""Validate comments before incurring inference costs, and validate the resulting labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from commentlens.functions.lists import distinct_entries, matching_condition_names
from commentlens.functions.literals import sql_array
from commentlens.functions.text import has_content
from commentlens.functions.times import utc_date
from commentlens.models.tasks import MAX_TOPICS
from commentlens.operators.answers import LABELS, LIST_LABELS
from commentlens.operators.partitioning import lookup_join, with_column_no_pushdown
from commentlens.sources.csv_files import COMMENT_COLUMNS
from commentlens.sources.tables import require_columns
from commentlens.sources.workspace import materialize


def with_comment_problems(comments: DataFrame) -> DataFrame:
    """Add a ``problems`` array of failed checks, empty if valid. Duplicates of a comment are flagged as ``repeat``."""
    require_columns(comments, ["row_no", *COMMENT_COLUMNS], "The comment table")
    duplicate_ids = materialize(
        comments.groupBy("comment_id")
        .agg(expr("min(row_no) AS _first_row_no"), expr("count(*) AS _n_rows"))
        .filter("_n_rows > 1")
    )
    problems = matching_condition_names(
        {
            "no_video": isnull("video_id"),
            "blank_text": ~has_content("text"),
            "bad_likes": expr("like_count IS NULL OR like_count < 0"),
            "bad_time": isnull(utc_date("published_at")),
            "repeat": expr("row_no > _first_row_no"),
        }
    )
    joined = lookup_join(comments, duplicate_ids, "comment_id", "row_no")
    return with_column_no_pushdown(joined, "problems", problems).select(
        *comments.columns, "problems"
    )


def with_label_problems(labels: DataFrame, allowed_topics: Sequence[str]) -> DataFrame:
    """Validate saved labels against the prompt's rules, adding ``problems`` and ``unknown_topics`` columns."""
    is_failed = isnotnull("raw_output")
    unknown_topics = sort_array(
        array_except(distinct_entries("topics"), expr(sql_array(allowed_topics)))
    )
    null_checks = [f"{name} IS NULL" for name in LABELS] + [
        f"exists({name}, x -> x IS NULL)" for name in LIST_LABELS
    ]
    problems = matching_condition_names(
        {
            "null_value": expr(" OR ".join(null_checks)),
            "topic_count": expr(f"array_size(topics) NOT BETWEEN 1 AND {MAX_TOPICS}"),
            "unknown_topic": expr("size(unknown_topics) > 0"),
            "repeated_topic": array_size(array_compact("topics"))
            > size(distinct_entries("topics")),
        }
    )
    checked = labels.withColumn(
        "unknown_topics", when(is_failed, array()).otherwise(unknown_topics)
    )
    return with_column_no_pushdown(
        checked, "problems", when(is_failed, array(lit("failed"))).otherwise(problems)
    )
