"""Test request export and logged reply processing for external models against plain Python references."""

import json
import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from commentlens.jobs.explore import explore, summarize_charts
from commentlens.models import tasks
from commentlens.operators.transcripts import CONFIDENCES, score_replies
from commentlens.plans import labeling, replies, topics
from commentlens.plans.common_sql import LATEST_LABELS, TOP_ROWS
from commentlens.plans.labeling_sql import BATCH_PROMPTS
from tests import brute_force
from tests.helpers import assert_rows_equal, run_duckdb_query, read_table_rows


def compute_expected_confidences(row, is_parsed):
    reply = row["reply"]
    tokens = row["tokens"]
    logprobs = row["logprobs"]
    if (
        None in (tokens, logprobs)
        or len(tokens) != len(logprobs)
        or None in tokens
        or "".join(tokens) != reply
    ):
        return [None] * 3

    def span_confidence(start, end):
        tokens_with_offsets = zip(
            accumulate(map(len, tokens), initial=0), tokens, logprobs
        )
        span_logprobs = [
            value
            for offset, token, value in tokens_with_offsets
            if max(offset, start) < min(offset + len(token), end)
        ]
        valid_logprobs = [
            value
            for value in span_logprobs
            if value is not None and -math.inf < value <= 0
        ]
        return (
            math.exp(sum(valid_logprobs) / len(valid_logprobs))
            if valid_logprobs
            else None
        )

    if not is_parsed:
        return [span_confidence(0, len(reply)), None, None]
    payload = re.search(r"(?s)```.*?```", reply) or re.search(r"(?s)\{.*\}", reply)
    verdicts = list(
        re.compile(r'"is_ai_related"\s*:\s*(true|false)').finditer(
            reply, *payload.span()
        )
    )
    return [
        span_confidence(0, len(reply)),
        span_confidence(0, payload.start()),
        span_confidence(*verdicts[-1].span(1)) if verdicts else None,
    ]


def load_latest_group_topics(data_dir):
    reply_rows = sorted(
        read_table_rows(data_dir, "group_replies"), key=lambda row: row["reply_id"]
    )
    parsed = (
        (row["video_id"], brute_force.parse_group_answer(row["reply"]))
        for row in reply_rows
    )
    return {
        video_id: answer["topics"]
        for video_id, answer in parsed
        if answer["parse_status"] == "ok"
    }


def test_scores_logged_transcript_replies(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "transcript_replies"):
        answer = brute_force.parse_group_answer(row["reply"])
        is_parsed = answer.pop("raw_output") is None
        summary = (
            json.loads(brute_force.payload(row["reply"], "{", "}")).get("summary")
            if is_parsed
            else None
        )
        passthrough = {
            name: row[name]
            for name in ("reply_id", "video_id", "title", "published_at")
        }
        scores = dict(zip(CONFIDENCES, compute_expected_confidences(row, is_parsed)))
        expected.append(
            {
                **passthrough,
                **answer,
                **scores,
                "summary": summary if isinstance(summary, str) else None,
            }
        )
    assert_rows_equal(
        replies.score_logged_transcript_replies(spark, data_dir), expected
    )


def test_confidence_scores_use_correct_token_spans(spark):
    # Synthetic reply: one token overlaps the opening code fence, and a verdict is quoted after the closing fence.
    tokens = [
        "Hm 😀",
        ".```json{",
        '"is_ai_related":true,"is_ai_related"',
        ": fa",
        "",
        "lse",
    ]
    tokens += ['}```"is_ai_related":true']
    row = ("".join(tokens), tokens, [-1.0, -2.0, math.nan, -3.0, -50.0, -5.0, 0.5])
    scores = (
        score_replies(spark.createDataFrame([row], ["reply", "tokens", "logprobs"]))
        .select(*CONFIDENCES)
        .first()
    )
    assert list(scores) == pytest.approx(
        [math.exp(-2.75), math.exp(-1.5), math.exp(-4)]
    )


def test_explore_accepts_scored_videos(spark, tiny_dir, tmp_path):
    summary_df = summarize_charts(
        explore(replies.score_logged_transcript_replies(spark, tiny_dir), tmp_path)
    )
    assert (
        "rows",
        "total",
        len(read_table_rows(tiny_dir, "transcript_replies")),
    ) in summary_df.collect()


def test_exported_requests_cover_all_pending_batches_and_groups(spark, data_dir):
    topics_by_video = load_latest_group_topics(data_dir)
    pending_groups = defaultdict(list)
    for row in run_duckdb_query(
        data_dir, f"SELECT * FROM {TOP_ROWS} ORDER BY video_id, place"
    ):
        if row["video_id"] not in topics_by_video:
            pending_groups[row["video_id"]].append(row)
    expected = [
        (
            "comments",
            batch["batch_no"],
            None,
            batch["comment_ids"],
            tasks.label_each(),
            batch["user_message"],
        )
        for batch in run_duckdb_query(data_dir, BATCH_PROMPTS)
    ]
    for request_no, (video_id, rows) in enumerate(pending_groups.items(), 1):
        message = "Comments:" + "".join(
            f'\n{row["place"]}. "{row["text"] or ""}"' for row in rows
        )
        expected.append(
            (
                "group",
                request_no,
                video_id,
                [row["comment_id"] for row in rows],
                tasks.label_group(),
                message,
            )
        )
    actual_df = labeling.export_labeling_requests(spark, data_dir)
    rows = [
        (*ids, task.instructions, message, 0.0, 512) for *ids, task, message in expected
    ]
    assert_rows_equal(actual_df, [dict(zip(actual_df.columns, row)) for row in rows])


@pytest.mark.parametrize("task_for", [tasks.label_each, tasks.label_group])
@pytest.mark.parametrize(
    "guide",
    [
        {**tasks.COMMENT_TOPICS, **tasks.VIDEO_TOPICS},
        tasks.build_topic_guide(["gardening"]),
    ],
)
def test_few_shot_examples_are_valid_for_topic_guide(task_for, guide):
    instructions = task_for(guide).instructions
    answers = [json.loads(answer) for answer in re.findall(r"\{.*?\}", instructions)]
    assert len(answers) == 2 and all(topic in instructions for topic in guide)
    for answer in answers:
        assert (
            brute_force.labels(answer) == answer
            and set(answer["topics"]) <= guide.keys()
        )


def test_crosswalk(spark, data_dir):
    cues = read_table_rows(data_dir, "cue_terms")
    topics_by_video = load_latest_group_topics(data_dir)
    guide, group_guide = (
        {cue[column] for cue in cues} - {None} for column in ("topic", "group_topic")
    )
    matched_rows = [
        row
        for row in run_duckdb_query(data_dir, f"SELECT * FROM {LATEST_LABELS}")
        if row["video_id"] in topics_by_video
    ]
    topic_counts = Counter(
        topic
        for row in matched_rows
        for topic in guide.intersection(row["topics"] or ())
    )
    expected = []
    for group_topic in group_guide:
        group_rows = [
            row
            for row in matched_rows
            if group_topic in topics_by_video[row["video_id"]]
        ]
        video_ids = {
            topic: [
                row["video_id"] for row in group_rows if topic in (row["topics"] or ())
            ]
            for topic in guide
        }
        best_topic = min(guide, key=lambda topic: (-len(video_ids[topic]), topic))
        for topic in filter(video_ids.get, guide):
            share = len(video_ids[topic]) / len(group_rows)
            counts = {
                "n_comments": len(video_ids[topic]),
                "n_videos": len(set(video_ids[topic])),
                "is_best": topic == best_topic,
            }
            ratios = {
                "topic_share": share,
                "lift": share / (topic_counts[topic] / len(matched_rows)),
            }
            expected.append(
                {"group_topic": group_topic, "topic": topic, **counts, **ratios}
            )
    assert_rows_equal(topics.topic_guide_crosswalk(spark, data_dir), expected)
