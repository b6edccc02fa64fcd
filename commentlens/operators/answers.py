"""Parse model replies into labels, tolerating malformed output.

A bad reply never drops a row. The row gets empty arrays and false flags, and ``parse_status`` records the reason:

* ``ok``: the answer is a JSON object; missing or wrongly typed fields take their defaults.
* ``missing``: the reply's array is too short.
* ``invalid``: the array element is not an object.
* ``unparsed``: the reply could not be parsed, and ``raw_output`` holds a truncated copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    substring,
    when,
)

from commentlens.functions import reply_json
from commentlens.functions.text import trim_space
from commentlens.functions.times import timestamp_to_utc_date
from commentlens.operators.partitioning import with_column_no_pushdown
from commentlens.operators.selection import dedup_keep_first

LIST_LABELS = ("keywords", "topics")
FLAG_LABELS = ("is_ai_related", "is_ai_generated_content")
LABELS = LIST_LABELS + FLAG_LABELS
PARSE_STATUSES = ("ok", "missing", "invalid", "unparsed")
RAW_OUTPUT_CHARS = 200


def with_reply_json(replies: DataFrame) -> DataFrame:
    """Add the JSON ``payload`` extracted from each ``reply``, its ``kind`` and, for arrays, the tagged ``answers``."""
    extracted = replies.withColumn("payload", reply_json.list_payload("reply"))
    parsed = with_column_no_pushdown(
        extracted, "_value", reply_json.parse_strictly("payload")
    )
    derived_cols = {
        "kind": reply_json.kind_of("_value"),
        "answers": reply_json.elements("_value"),
    }
    return parsed.withColumns(derived_cols).drop("_value")


def align_answers(replies: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode ``array_col`` into ``element_col`` and match each element to its answer in ``reply`` by position.

    Returns one row per element, with the passthrough columns, ``place``, labels, ``parse_status`` and
    ``raw_output``. Extra answers are ignored. Does not shuffle.
    """
    passthrough_cols = [
        name for name in replies.columns if name not in (array_col, "reply")
    ]
    aligned = (
        with_reply_json(replies)
        .withColumn("raw_output", _raw_output(isnull("answers")))
        .select(
            *passthrough_cols,
            "answers",
            "raw_output",
            posexplode(array_col).alias("_index", element_col),
        )
        .withColumns({"place": expr("_index + 1"), "_answer": get("answers", "_index")})
    )
    status = (
        when(isnotnull("raw_output"), "unparsed")
        .when(expr("place > array_size(answers)"), "missing")
        .when(reply_json.is_object("_answer"), "ok")
        .otherwise("invalid")
    )
    labelled = _with_labels(aligned.withColumn("parse_status", status))
    return labelled.select(
        *passthrough_cols, "place", element_col, *LABELS, "parse_status", "raw_output"
    )


def read_object_replies(
    replies: DataFrame, text_fields: Sequence[str] = ()
) -> DataFrame:
    """Replace each ``reply`` (reasoning, then one JSON object) with labels, ``parse_status`` and ``raw_output``.

    ``text_fields`` lists additional fields to extract as nullable strings.
    """
    extracted = replies.withColumn("_answer", reply_json.object_payload("reply"))
    parsed = with_column_no_pushdown(
        extracted, "_answer", reply_json.parse_strictly("_answer")
    )
    status = when(reply_json.is_object("_answer"), "ok").otherwise("unparsed")
    labelled = _with_labels(parsed, text_fields).withColumn("parse_status", status)
    return labelled.withColumn(
        "raw_output", _raw_output(expr("parse_status <> 'ok'"))
    ).drop("reply", "_answer")


def _with_labels(answers: DataFrame, text_fields: Sequence[str] = ()) -> DataFrame:
    parsers = {
        **dict.fromkeys(text_fields, reply_json.as_string),
        **dict.fromkeys(LIST_LABELS, reply_json.as_string_list),
        **dict.fromkeys(FLAG_LABELS, reply_json.as_flag),
    }
    parsed = answers.withColumn("_fields", reply_json.fields("_answer", tuple(parsers)))
    return parsed.withColumns(
        {name: parse(f"_fields.{name}") for name, parse in parsers.items()}
    ).drop("_fields")


def _raw_output(is_unparsed: Column) -> Column:
    return when(is_unparsed, substring(trim_space("reply"), 1, RAW_OUTPUT_CHARS))


def parse_logged_answers(batch_replies: DataFrame) -> DataFrame:
    """Apply ``align_answers`` to a reply log with ``batch_id``, ``replied_at``, ``comment_ids`` and ``reply``."""
    return align_answers(batch_replies, "comment_ids", "comment_id")


def failure_rates(batch_replies: DataFrame) -> DataFrame:
    """Compute parse status counts and the failure rate of logged answers, per UTC day and batch size."""
    group_keys = {
        "reply_day": timestamp_to_utc_date("replied_at"),
        "batch_size": size("comment_ids"),
    }
    status_counts = (
        expr(f"count_if(parse_status = '{status}') AS n_{status}")
        for status in PARSE_STATUSES
    )
    return (
        parse_logged_answers(batch_replies.withColumns(group_keys))
        .groupBy(*group_keys)
        .agg(
            expr("count_if(place = 1) AS n_batches"),
            *status_counts,
            expr("count_if(parse_status <> 'ok') / count(*) AS failure_share"),
        )
    )


def position_effects(batch_replies: DataFrame) -> DataFrame:
    """Aggregate logged answers by prompt position (``place``). Drift across positions means batches are too large."""
    ok_filter = "FILTER (WHERE parse_status = 'ok')"
    return (
        parse_logged_answers(batch_replies)
        .groupBy("place")
        .agg(
            expr("count(*) AS n_answers"),
            expr("avg(int(parse_status <> 'ok')) AS failure_share"),
            expr(f"avg(int(is_ai_related)) {ok_filter} AS ai_share"),
            expr(f"avg(size(topics)) {ok_filter} AS mean_topics"),
        )
    )


def best_answers(batch_replies: DataFrame) -> DataFrame:
    """Return each comment's latest answer, preferring valid ones, and its ``n_attempts``. Supports streaming."""
    priority = expr("struct(parse_status = 'ok' AS is_ok, replied_at, batch_id, place)")
    return (
        parse_logged_answers(batch_replies)
        .filter("comment_id IS NOT NULL")
        .groupBy("comment_id")
        .agg(
            max_by(struct("batch_id", "parse_status", *LABELS), priority).alias("best"),
            count("*").alias("n_attempts"),
        )
        .select("comment_id", "best.*", "n_attempts")
    )


def merge_answers(labels: DataFrame, batch_replies: DataFrame) -> DataFrame:
    """Upsert logged answers where labels are missing or failed, returning one row per comment.

    ``outcome`` is ``inserted``, ``repaired`` or ``kept``. Valid labels are never overwritten, so the merge is
    idempotent for labels. Columns that an answer does not provide are unchanged in existing rows and null in inserted
    rows, except that inserted rows get a ``row_no`` above the current maximum.
    """
    (next_row_no,) = labels.selectExpr("coalesce(max(row_no) + 1, 0)").first()
    saved = dedup_keep_first(labels.drop("outcome"), "comment_id", [desc("row_no")])
    answers = best_answers(batch_replies).filter("parse_status = 'ok'")
    merged = (
        saved.withColumn("_is_saved", lit(True))
        .join(
            answers.select("comment_id", struct(*LABELS).alias("_new")),
            "comment_id",
            "full",
        )
        .selectExpr(
            "*",
            """CASE WHEN _is_saved IS NULL THEN 'inserted'
                    WHEN raw_output IS NOT NULL AND _new IS NOT NULL THEN 'repaired'
                    ELSE 'kept' END AS outcome""",
        )
    )
    updates = {
        name: expr(f"if(outcome = 'kept', {name}, _new.{name})") for name in LABELS
    }
    updates["raw_output"] = expr("if(outcome = 'kept', raw_output, NULL)")
    updates["row_no"] = coalesce("row_no", next_row_no + monotonically_increasing_id())
    if "parse_status" in saved.columns:
        updates["parse_status"] = expr("if(outcome = 'kept', parse_status, 'ok')")
    return merged.withColumns(updates).select(*saved.columns, "outcome")
