"""Test model reply parsing. All replies are synthetic, and many are deliberately malformed."""

import json
import random
from collections import defaultdict
from datetime import datetime
from statistics import fmean

from commentlens.jobs.maintenance import merge_logged_answers
from commentlens.operators import answers
from commentlens.plans import replies, streams
from commentlens.sources.dataset import SCHEMAS, load
from commentlens.sources.tables import SavedTable
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_rows, read_table_rows

MINIMAL_REPLY = '{"is_ai_related": true}'
FULL_REPLY = json.dumps(
    {
        "keywords": ['a "b"', "é\\", ""],
        "topics": ["s"],
        "is_ai_related": True,
        "x": {"y": [1.5, None]},
    }
)
EDGE_CASE_REPLIES = [
    *[
        None,
        "",
        " \n",
        "no",
        "null",
        "12",
        '"text"',
        "1, 2",
        "NaN",
        "[NaN]",
        "[01]",
        "[1e999]",
        "[1,]",
        "] [",
        "{]",
    ],
    *[
        f"[{MINIMAL_REPLY}, {MINIMAL_REPLY}]",
        f"[{MINIMAL_REPLY}, {{}}]",
        f"[{MINIMAL_REPLY}]",
        "[]",
        MINIMAL_REPLY,
        f"[{MINIMAL_REPLY}, 3]",
        f"[null, {MINIMAL_REPLY}]",
        f"[[{MINIMAL_REPLY}]]",
    ],
    *[
        f"[{MINIMAL_REPLY}, {MINIMAL_REPLY}] see [1]",
        f'[{MINIMAL_REPLY}, {{"is_ai',
        "[{'is_ai_related': true}]",
        "x" * 300,
        '["a\nb"]',
    ],
    *[
        f"```json\n[{FULL_REPLY}]\n```",
        f"```JSON\n[{MINIMAL_REPLY}]```",
        f"```oops``` [{MINIMAL_REPLY}]",
        f"```json [{MINIMAL_REPLY}]",
        "``````",
    ],
    *[
        '```1,"END"```',
        '```1,"END"]```',
        '```1,"END```',
        f"Well [1] says\n{FULL_REPLY}\nthat is all",
        f"{MINIMAL_REPLY} {MINIMAL_REPLY}",
    ],
    json.dumps([MINIMAL_REPLY]),
    '[{"is_ai_related": "true", "keywords": "[\\"a\\"]", "topics": ["a", 1], "is_ai_generated_content": true}]',
    '[{"topics": ["a"], "topics": ["b"], "keywords": ["c"], "keywords": null, "Is_ai_related": true}]',
    '[{"\\u0074opics": ["\\ud83d\\ude00"], "keywords": [["a"]], "is_ai_related": 1, "is_ai_related": true}]',
    '{"skeywords": ["a"], "keywords": ["true", "{", "["], "topics": [true]}',
]


def generate_corrupted_replies(count):
    rng = random.Random(0)
    for _ in range(count):
        chars = list(
            rng.choice(
                [
                    f"[{FULL_REPLY}, {MINIMAL_REPLY}]",
                    FULL_REPLY,
                    f"Sure:\n```json\n[{MINIMAL_REPLY}, {FULL_REPLY}]\n```",
                ]
            )
        )
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *"[]{}\",:\\'` \n1e-.tn/"]
            )
        yield "".join(chars)


def test_edge_case_reply_parsing_matches_python_reference(spark):
    texts = [*EDGE_CASE_REPLIES, *generate_corrupted_replies(5_000)]
    batches = [
        {
            "batch_id": batch_id,
            "replied_at": datetime(2025, 1, 1),
            "comment_ids": ["a", "b"],
            "reply": text,
        }
        for batch_id, text in enumerate(texts)
    ]
    log_df = spark.createDataFrame(batches, SCHEMAS["batch_replies"])

    actual_df = answers.with_reply_json(log_df).selectExpr(
        "reply", "payload", "kind", "array_size(answers) AS n_elements"
    )
    assert_rows_equal(
        actual_df,
        [{"reply": text, **brute_force.parse_reply_json(text)} for text in texts],
    )
    expected_answers = [
        answer for batch in batches for answer in brute_force.aligned_answers(batch)
    ]
    assert_rows_equal(
        answers.parse_logged_answers(log_df).drop("replied_at"), expected_answers
    )
    expected_objects = [
        {"batch_id": batch_id, **brute_force.parse_group_answer(text)}
        for batch_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        answers.read_object_replies(log_df.select("batch_id", "reply")),
        expected_objects,
    )


def test_logged_replies(spark, data_dir):
    batches = read_table_rows(data_dir, "batch_replies")
    expected_json = [
        {"batch_id": batch["batch_id"], **brute_force.parse_reply_json(batch["reply"])}
        for batch in batches
    ]
    assert_rows_equal(replies.extract_reply_json(spark, data_dir), expected_json)
    expected_answers = [
        answer for batch in batches for answer in brute_force.aligned_answers(batch)
    ]
    assert_rows_equal(replies.align_batch_answers(spark, data_dir), expected_answers)
    expected_groups = [
        {
            "reply_id": row["reply_id"],
            "video_id": row["video_id"],
            **brute_force.parse_group_answer(row["reply"]),
        }
        for row in read_table_rows(data_dir, "group_replies")
    ]
    assert_rows_equal(replies.parse_group_replies(spark, data_dir), expected_groups)


def test_failure_rates(spark, data_dir):
    statuses_by_group = defaultdict(list)
    for batch in read_table_rows(data_dir, "batch_replies"):
        for answer in brute_force.aligned_answers(batch):
            statuses_by_group[
                batch["replied_at"].date(), len(batch["comment_ids"])
            ].append(answer["parse_status"])
    expected = [
        {
            "reply_day": day,
            "batch_size": batch_size,
            "n_batches": len(statuses) // batch_size,
            **{
                f"n_{status}": statuses.count(status)
                for status in answers.PARSE_STATUSES
            },
            "failure_share": 1 - statuses.count("ok") / len(statuses),
        }
        for (day, batch_size), statuses in statuses_by_group.items()
    ]
    assert_rows_equal(replies.reply_failure_rates(spark, data_dir), expected)


def test_position_effects(spark, awkward_dir):
    answers_by_position = defaultdict(list)
    for batch in read_table_rows(awkward_dir, "batch_replies"):
        for answer in brute_force.aligned_answers(batch):
            answers_by_position[answer["place"]].append(answer)
    expected = [
        {
            "place": position,
            "n_answers": len(position_answers),
            "failure_share": 1 - len(valid_answers) / len(position_answers),
            "ai_share": fmean(answer["is_ai_related"] for answer in valid_answers),
            "mean_topics": fmean(len(answer["topics"]) for answer in valid_answers),
        }
        for position, position_answers in answers_by_position.items()
        for valid_answers in [
            [answer for answer in position_answers if answer["parse_status"] == "ok"]
        ]
    ]
    assert_rows_equal(replies.answer_position_effects(spark, awkward_dir), expected)


def load_attempts_by_comment(data_dir):
    """Return each comment's answers with the best last: failed parses before successful ones, then oldest to newest."""
    attempts = defaultdict(list)
    for batch in sorted(
        read_table_rows(data_dir, "batch_replies"),
        key=lambda row: (row["replied_at"], row["batch_id"]),
    ):
        for answer in brute_force.aligned_answers(batch):
            attempts[answer["comment_id"]].append(answer)
    attempts.pop(None, None)
    return {
        comment_id: sorted(rows, key=lambda answer: answer["parse_status"] == "ok")
        for comment_id, rows in attempts.items()
    }


def test_streamed_best_answers(spark, data_dir):
    columns = ["comment_id", "batch_id", "parse_status", *answers.LABELS]
    expected = [
        {
            **{column: attempts[-1][column] for column in columns},
            "n_attempts": len(attempts),
        }
        for attempts in load_attempts_by_comment(data_dir).values()
    ]
    assert_rows_equal(streams.stream_batch_answers(spark, data_dir), expected)


def test_merged_answers(spark, data_dir):
    existing_rows = sorted(
        read_table_rows(data_dir, "labeled_comments"), key=lambda row: row["row_no"]
    )
    merged = {row["comment_id"]: {**row, "outcome": "kept"} for row in existing_rows}
    for comment_id, (*_, best_answer) in load_attempts_by_comment(data_dir).items():
        if best_answer["parse_status"] == "ok" and comment_id not in merged:
            merged[comment_id] = {**best_answer, "outcome": "inserted"}
        elif (
            best_answer["parse_status"] == "ok"
            and merged[comment_id]["raw_output"] is not None
        ):
            merged[comment_id] = {**best_answer, "outcome": "repaired"}
    actual_df = replies.merge_batch_answers(spark, data_dir)
    assert_rows_equal(
        actual_df,
        [
            {column: row[column] for column in actual_df.columns}
            for row in merged.values()
        ],
    )


def test_label_merge_is_idempotent(spark, sample_dir, tmp_path):
    SavedTable(spark, tmp_path).append(load(spark, sample_dir, "labeled_comments"))
    log_df = load(spark, sample_dir, "batch_replies")
    first_merge_rows = collect_rows(merge_logged_answers(str(tmp_path), log_df))
    second_merge_df = merge_logged_answers(str(tmp_path), log_df)
    assert {row["outcome"] for row in first_merge_rows} == {
        "kept",
        "repaired",
        "inserted",
    }
    assert_rows_equal(
        second_merge_df, [{**row, "outcome": "kept"} for row in first_merge_rows]
    )
