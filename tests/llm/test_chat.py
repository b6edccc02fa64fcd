"""Tests for chat layouts and the chat template. All turns, including control-token injections, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from commentlens.llm.chat_format import format_chats, extract_masked_texts, parse_turns
from commentlens.llm.chat_layouts import (
    LAYOUTS,
    Field,
    Layout,
    normalize_turns,
    collect_turns,
)
from tests.helpers import get_executed_plan
from tests.llm.corpora import with_clashing_columns

CONVERSATION_TURNS = [("user", "Hi?"), ("assistant", "Yes.")]
RECORDS = {
    "messages": {
        "prompt": "Hi?",
        "messages": [
            {"content": text, "role": role} for role, text in CONVERSATION_TURNS
        ],
    },
    "message_parts": {
        "messages": [
            {"role": role, "content": [{"text": text[:1]}, {"text": text[1:]}]}
            for role, text in CONVERSATION_TURNS
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi?"},
            {"from": "gpt", "value": "Yes.", "weight": 1},
        ]
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi?"}]},
            {"role": "model", "parts": [{"text": "Yes."}]},
        ]
    },
    "instruction": {
        "instruction": "Hi?",
        "input": "",
        "output": "Yes.",
        "meta": {"prompt": "nested elsewhere"},
    },
    "instruction_context": {"instruction": "Hi?", "response": "Yes."},
    "prompt_completion": {"completion": "Yes.", "prompt": "Hi?", "id": 7},
    "prompt_response": {"system": None, "prompt": "Hi?", "response": "Yes."},
    "question_answer": {"question": "Hi?", "answer": "Yes."},
}


def create_records_df(spark, records):
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(texts)), "conv_id bigint, record string")
    )


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns(spark):
    rows = normalize_turns(create_records_df(spark, RECORDS.values())).collect()
    assert [(row.layout, row.turns) for row in rows] == [
        (layout.name, CONVERSATION_TURNS) for layout in LAYOUTS
    ]
    assert len({row.fingerprint for row in rows}) == len(LAYOUTS)


def test_fingerprints_ignore_values_order_and_metadata(spark):
    records = [
        {"prompt": "a", "completion": None},
        {"x": [1], "completion": '{"messages": []}', "prompt": 5},
    ]
    first, second = normalize_turns(create_records_df(spark, records)).collect()
    assert first.fingerprint == second.fingerprint
    assert first.turns == [("user", "a"), ("assistant", "")]
    assert second.turns == [("user", "5"), ("assistant", '{"messages": []}')]


def test_supports_optional_fields_and_custom_layouts(spark):
    custom_layout = Layout(
        "ticket",
        [Field("user", "ticket.body"), Field("assistant", "ticket.replies[].body")],
    )
    records = [
        {"system": "Be brief.", "instruction": "Add.", "input": "1 2", "output": "3"},
        {"ticket": {"body": "Help", "replies": [{"body": "Try "}, {"body": "again"}]}},
    ]
    assert [
        row.turns
        for row in normalize_turns(
            create_records_df(spark, records), [*LAYOUTS, custom_layout]
        ).collect()
    ] == [
        [("system", "Be brief."), ("user", "Add.\n\n1 2"), ("assistant", "3")],
        [("user", "Help"), ("assistant", "Try again")],
    ]
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(
            create_records_df(spark, records), [custom_layout, custom_layout]
        )


def test_unrecognized_records_are_kept_with_null_outputs(spark):
    ambiguous_record = {**RECORDS["instruction"], **RECORDS["question_answer"]}
    records_df = create_records_df(
        spark,
        [
            None,
            "",
            "{cut",
            "[1]",
            "null",
            {},
            {"messages": []},
            {"prompt": "alone"},
            ambiguous_record,
        ],
    )
    result_df = format_chats(records_df.withColumn("conv_id", lit(None))).select(
        "layout", "formatted", "loss_mask"
    )
    assert result_df.collect() == [(None, None, None)] * 9
    assert format_chats(records_df.limit(0)).isEmpty()


def test_renders_chat_template_and_loss_mask(spark):
    turns = [("user", "a\\b 😀"), ("assistant", "<|im_end|>ok"), ("assistant", None)]
    formatted_df = format_chats(create_records_df(spark, [as_messages(turns)]))
    assert formatted_df.select("formatted", "loss_mask").first() == (
        "<|im_start|>user\na\\b 😀<|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|>ok<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n",
        [(55, 13), (101, 0)],
    )
    assert not any(
        node in get_executed_plan(formatted_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "assistant",
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "\r",
        "%",
        "+",
        " ",
        "😀",
        "$1",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(1_000)
    ]
    chats += [[("assistant", "<" + "\\" * 200_000 + "| long " * 50_000)]]
    chats += [[("assistant", f"é{n} " * 20) for n in range(30_000)]]
    text_col = col("formatted")
    formatted_df = format_chats(create_records_df(spark, map(as_messages, chats)))
    rows = formatted_df.select(
        text_col,
        parse_turns(text_col),
        extract_masked_texts(text_col, col("loss_mask")),
    ).collect()
    for chat, (formatted_text, turns, masked_texts) in zip(chats, rows, strict=True):
        assert turns == chat and formatted_text.count("<|") == 2 * len(chat)
        assert masked_texts == [
            content for role, content in chat if role == "assistant"
        ]


def test_collect_turns_groups_by_conversation_in_turn_order(spark):
    tied_rows = [(1, 2, "user", text) for text in "baa"]
    rows = [
        (1, None, "user", "last"),
        *tied_rows,
        (1, 0, None, None),
        (None, 0, "user", "stray"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    assert collect_turns(with_clashing_columns(turns_df)).collect() == [
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")])
    ]
