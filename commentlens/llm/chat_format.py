"""Render canonical turns as one training text with a loss mask, and read such a text back, with built-in functions.

A turn is written as ``<|im_start|>``, the role, a line feed, the text, ``<|im_end|>`` and a line feed. Inside a text,
one backslash is added wherever ``<`` and ``|`` have only backslashes between them. No text can therefore hold a control
string or forge a turn, all other text stays as it is, and removing that backslash gives the original. Roles are
percent-encoded, which leaves ordinary names alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from commentlens.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Appending to an array copies it, and finding a code point scans the text before it. Working in chunks of turns keeps
# both cheap in a very long conversation.
_CHUNK_SIZE = 128


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    learned_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format JSON chat records (``conv_id``, ``record``) of mixed layouts for training, without a shuffle.

    The result has ``conv_id``, ``fingerprint``, ``layout``, the ``formatted`` text and its ``loss_mask``: a span
    (``start`` from 0 and ``length``, in code points) over exactly the text of each turn of the ``learned_roles``.

    Every row stays, also repeated ones and those with a null id. A record that is null or fits no layout has nulls in
    the last three columns. A null or empty text gives an empty turn and an empty span, and long texts stay whole. An
    empty table stays empty. Other columns are ignored.
    """
    written = normalize_turns(records, layouts).withColumn(
        "turns",
        transform(
            "turns",
            lambda turn: struct(
                concat(lit(TURN_START), url_encode(turn.role), lit("\n")).alias("head"),
                escape(turn.text).alias("body"),
                turn.role.isin(*learned_roles).alias("is_learned"),
            ),
        ),
    )
    formatted = array_join(
        transform("turns", lambda turn: concat(turn.head, turn.body, lit(TURN_END))), ""
    )
    return written.withColumns(
        {"formatted": formatted, "loss_mask": _build_loss_mask(col("turns"))}
    ).drop("turns")


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""

    def turn(written: Column) -> Column:
        role = substring_index(written, "\n", 1)
        text = substr(written, F.length(role) + 2)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(formatted, lit(pattern), 1), turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """The original texts under the spans of a loss mask, in order."""

    def texts_of_chunk(spans: Column) -> Column:
        first = spans[0]["start"]
        last = element_at(spans, -1)

        def cut(stretch: Column) -> Column:
            return transform(
                spans,
                lambda span: substr(stretch, span["start"] - first + 1, span["length"]),
            )

        return _bind_once(
            substr(formatted, first + 1, last["start"] + last["length"] - first), cut
        )

    return transform(
        flatten(transform(_split_into_chunks(loss_mask), texts_of_chunk)), unescape
    )


def _build_loss_mask(turns: Column) -> Column:
    def progress(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def add_turn(so_far: Column, turn: Column) -> Column:
        start = so_far["end"] + F.length(turn.head)
        length = F.length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn.is_learned, concat(so_far["spans"], array(span))).otherwise(
            so_far["spans"]
        )
        return progress(start + length + len(TURN_END), spans)

    def add_chunk(so_far: Column, chunk: Column) -> Column:
        def joined(own: Column) -> Column:
            return progress(own["end"], concat(so_far["spans"], own["spans"]))

        return aggregate(chunk, progress(so_far["end"], no_spans), add_turn, joined)

    no_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(_split_into_chunks(turns), progress(lit(0), no_spans), add_chunk)[
        "spans"
    ]


def _split_into_chunks(entries: Column) -> Column:
    def cut(own: Column) -> Column:
        firsts = F.filter(
            sequence(lit(1), size(own) + 1, lit(_CHUNK_SIZE)),
            lambda first: first <= size(own),
        )
        return when(
            own.isNotNull(),
            transform(firsts, lambda first: F.slice(own, first, _CHUNK_SIZE)),
        )

    return _bind_once(entries, cut)


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable; an expression inside a lambda would be evaluated again for every element."""
    return transform(array(value), use)[0]
