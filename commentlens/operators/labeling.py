"""Label comments, comment groups and transcripts by prompting a model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    named_struct,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    transform,
)

from commentlens.functions.lists import most_frequent
from commentlens.functions.prompts import build_batch_prompt, on_one_line
from commentlens.functions.text import null_to_empty
from commentlens.models import tasks
from commentlens.models.base import Model, Task
from commentlens.models.hosted import message_bytes
from commentlens.operators.answers import (
    FLAG_LABELS,
    LABELS,
    align_answers,
    read_object_replies,
)
from commentlens.operators.ordering import with_global_row_number
from commentlens.operators.partitioning import repartition_if_needed
from commentlens.operators.passages import QUOTING_BYTES, judge_in_passages
from commentlens.operators.screening import filter_min_words
from commentlens.operators.selection import COMMENTS_PER_VIDEO, top_comments
from commentlens.sources.sizes import task_count

COMMENTS_PER_PROMPT = 5
PROMPTS_PER_SAVE = 100
ANSWER_COLUMNS = (*LABELS, "parse_status", "raw_output")


def pack_batches(df: DataFrame, batch_size: int = COMMENTS_PER_PROMPT) -> DataFrame:
    """Batch rows into ``members`` arrays of up to ``batch_size``, with one shuffle and no global sort.

    Rows are hash-partitioned by their unique ``row_no`` into one partition per task, and only the last batch of a
    partition can be incomplete. Batches are deterministic across task retries.
    """
    n_tasks = task_count(df)
    partition_id = pmod(F.hash("row_no"), lit(n_tasks))
    return (
        df.select(struct("*").alias("member"), partition_id.alias("lane"))
        .repartitionById(n_tasks, "lane")
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("lane").orderBy("member.row_no")),
        )
        .groupBy("lane", expr(f"(position - 1) div {batch_size:d}"))
        .agg(_collect_ordered("member", "position").alias("members"))
        .select("members")
    )


def build_numbered_prompts(
    comments: DataFrame,
    order_by: Sequence[Column | str],
    batch_size: int = COMMENTS_PER_PROMPT,
    prompts_per_save: int = PROMPTS_PER_SAVE,
) -> DataFrame:
    """Batch comments, sorted by ``order_by``, into numbered prompts and save groups for an external batch service."""
    numbered = with_global_row_number(comments, order_by, "position")
    batches = numbered.groupBy(
        expr(f"(position - 1) div {batch_size:d} + 1 AS batch_no")
    ).agg(_collect_ordered(struct("comment_id", "text"), "position").alias("members"))
    return batches.select(
        "batch_no",
        expr(f"(batch_no - 1) div {prompts_per_save:d} + 1 AS save_no"),
        expr("members.comment_id AS comment_ids"),
        build_batch_prompt("members.text").alias("user_message"),
    )


def classify_comments(
    comments: DataFrame,
    model: Model,
    task: Task | None = None,
    batch_size: int = COMMENTS_PER_PROMPT,
) -> DataFrame:
    """Add labels, ``parse_status`` and ``raw_output`` to every row. Requires ``text`` and a unique ``row_no``.

    Input rows are carried alongside their prompt, which avoids a join. Each action on the result calls the model again.
    A text that exceeds its share of the model's context window is split into passages and labelled separately.
    """
    df, task = comments.drop(*ANSWER_COLUMNS), task or tasks.label_each()

    def label_in_batches(short_texts: DataFrame) -> DataFrame:
        return _label_batches(
            pack_batches(short_texts, batch_size), "text", "Comments:", model, task
        )

    def label_individually(passages: DataFrame) -> DataFrame:
        return _label_batches(
            _to_single_row_batches(passages), "text", "Comments:", model, task
        )

    return _label_by_length(
        df,
        "text",
        message_bytes(model, task),
        batch_size,
        label_in_batches,
        label_individually,
    )


def create_empty_labels(comments: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``classify_comments``, without calling a model."""
    empty_df = comments.drop(*ANSWER_COLUMNS).limit(0)
    return _unpack_replies(
        empty_df.selectExpr("array(struct(*)) AS members", "'' AS reply")
    )


def classify_transcripts(
    transcripts: DataFrame, model: Model, task: Task | None = None
) -> DataFrame:
    """Label rows like ``classify_comments``, with one prompt per ``transcript``, or per passage of a long one."""
    df, task = (
        repartition_if_needed(transcripts.drop(*ANSWER_COLUMNS)),
        task or tasks.label_each(),
    )

    def label_individually(texts: DataFrame) -> DataFrame:
        return _label_batches(
            _to_single_row_batches(texts), "transcript", "Transcript:", model, task
        )

    return _label_by_length(
        df,
        "transcript",
        message_bytes(model, task),
        1,
        label_individually,
        label_individually,
    )


def group_top_comments(
    comments: DataFrame, group_size: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Collect the ``comment_ids`` and ``texts`` of each video's most-liked comments, in rank order."""
    members = _collect_ordered(struct("comment_id", "text"), "place").alias("members")
    groups = top_comments(comments, group_size).groupBy("video_id").agg(members)
    return groups.selectExpr(
        "video_id", "members.comment_id AS comment_ids", "members.text AS texts"
    )


def classify_groups(
    comments: DataFrame,
    model: Model,
    task: Task | None = None,
    group_size: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Label each video from one prompt of its most-liked comments, split into passages if it is too long."""
    task = task or tasks.label_group()

    def label_groups(groups: DataFrame) -> DataFrame:
        return read_object_replies(
            model.answer(_with_user_message(groups, "Comments:"), task).drop(
                "user_message"
            )
        )

    def label_passages(passages: DataFrame) -> DataFrame:
        return label_groups(passages.withColumn("texts", array("listing")))

    groups = repartition_if_needed(group_top_comments(comments, group_size)).withColumn(
        "listing", build_batch_prompt("texts", heading="")
    )
    labelled = _label_by_length(
        groups, "listing", message_bytes(model, task), 1, label_groups, label_passages
    )
    return labelled.select(
        "video_id", size("texts").alias("n_comments"), *ANSWER_COLUMNS
    )


def top_comment_topics(comments: DataFrame, model: Model) -> DataFrame:
    """Label each video's most-liked comments that meet the word minimum, and count comments and videos per topic.

    ``n_videos_led`` counts the videos where the topic is the most frequent; ties are broken by topic name.
    """
    labelled = classify_comments(
        top_comments(filter_min_words(comments)).select("row_no", "video_id", "text"),
        model,
    )
    return (
        labelled.select("video_id", explode(array_distinct("topics")).alias("topic"))
        .groupBy("video_id", "topic")
        .count()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY video_id ORDER BY count DESC, topic) = 1 AS leads",
        )
        .groupBy("topic")
        .agg(
            F.sum("count").alias("n_comments"),
            count("*").alias("n_videos"),
            count_if("leads").alias("n_videos_led"),
        )
    )


def _label_by_length(
    df: DataFrame,
    text_col: str,
    max_bytes: int | None,
    texts_per_prompt: int,
    label_short: Callable[[DataFrame], DataFrame],
    label_passages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Label texts that fit their share of a message's ``max_bytes`` directly, and longer texts in passages."""
    if max_bytes is None:
        return label_short(df)
    within_limit = octet_length(null_to_empty(text_col)) <= max(
        max_bytes // texts_per_prompt - QUOTING_BYTES, 0
    )
    labelled_long = judge_in_passages(
        df.filter(~within_limit),
        text_col,
        max_bytes - QUOTING_BYTES,
        label_passages,
        _merge_passage_labels,
    )
    return label_short(df.filter(within_limit)).unionByName(labelled_long)


def _merge_passage_labels(passages: GroupedData) -> DataFrame:
    """Merge passage labels: OR the flags, union the keywords and keep the most frequent topics.

    If only some passages have a valid answer, their labels are used and the status is ``partial``.
    """
    merged = passages.agg(
        expr("sort_array(array_distinct(flatten(collect_list(keywords)))) AS keywords"),
        expr("flatten(collect_list(array_distinct(topics))) AS topics"),
        *(expr(f"any({flag}) AS {flag}") for flag in FLAG_LABELS),
        expr(
            """CASE WHEN every(parse_status = 'ok') THEN 'ok' WHEN any(parse_status = 'ok') THEN 'partial'
                    ELSE min_by(parse_status, passage_no) END AS parse_status"""
        ),
        expr(
            "if(any(parse_status = 'ok'), NULL, min_by(raw_output, passage_no)) AS raw_output"
        ),
    )
    return merged.withColumn("topics", most_frequent("topics", tasks.MAX_TOPICS))


def _to_single_row_batches(df: DataFrame) -> DataFrame:
    return df.select(array(struct("*")).alias("members"))


def _label_batches(
    batches: DataFrame, text_col: str, heading: str, model: Model, task: Task | None
) -> DataFrame:
    prompts = _with_user_message(
        batches.selectExpr("members", f"members.{text_col} AS texts"), heading
    )
    return _unpack_replies(
        model.answer(prompts, task or tasks.label_each()).select("members", "reply")
    )


def _unpack_replies(replies: DataFrame) -> DataFrame:
    return align_answers(replies, "members", "member").select(
        "member.*", *ANSWER_COLUMNS
    )


def _with_user_message(prompts: DataFrame, heading: str) -> DataFrame:
    return prompts.withColumn(
        "user_message", build_batch_prompt(transform("texts", on_one_line), heading)
    )


def _collect_ordered(value: Column | str, position_col: str) -> Column:
    """Collect a bounded group's values into an array, sorted by the unique ``position_col``."""
    entries = collect_list(
        named_struct(lit("position"), position_col, lit("value"), value)
    )
    return array_sort(
        entries, lambda left, right: (left.position - right.position).cast("int")
    )["value"]
