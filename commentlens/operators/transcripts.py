"""Remove repeated text from transcripts, and summarise and classify full transcripts with a language model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    when,
)

from commentlens.functions.lists import most_frequent
from commentlens.functions.text import collapse_repeats, null_to_empty
from commentlens.models import tasks
from commentlens.models.base import Model
from commentlens.models.hosted import message_bytes
from commentlens.operators.answers import FLAG_LABELS, LABELS, read_object_replies
from commentlens.operators.partitioning import (
    repartition_if_needed,
    with_column_no_pushdown,
)
from commentlens.operators.passages import QUOTING_BYTES, judge_in_passages

# Default when the context window is unknown. At three bytes per token, this plus the instructions fits 8,192 tokens.
PASSAGE_BYTES = 16_000

CONFIDENCES = ("conf_total", "conf_rationale", "conf_classification")

_UP_TO_FENCED_PAYLOAD = r"(?s)\A(.*?)```.*?(?=```)"
_UP_TO_BARE_PAYLOAD = r"(?s)\A([^{]*+).*\}"
_UP_TO_LAST_VERDICT = r'(?s)\A.*"is_ai_related"\s*:\s*(true|false)'


def collapse_transcripts(transcripts: DataFrame) -> DataFrame:
    """Add ``collapsed``, the transcript without consecutive repeated words or caption lines, and ``chars_removed``."""
    collapsed = repartition_if_needed(transcripts).withColumn(
        "collapsed", collapse_repeats("transcript")
    )
    return collapsed.withColumn(
        "chars_removed", length(null_to_empty("transcript")) - length("collapsed")
    )


def score_transcripts(
    transcripts: DataFrame, model: Model, passage_bytes: int | None = None
) -> DataFrame:
    """Add a summary, labels and confidence scores (see ``score_replies``) to every transcript.

    Each distinct text is split on whitespace into passages that fit the model's context window, and every passage is
    classified. A flag is true if it is true for any passage; topics and keywords are ranked by passage count. All
    added columns are null for a transcript that is blank or has no parseable reply.
    """
    task = tasks.score()

    def classify_passages(passages: DataFrame) -> DataFrame:
        prompts = passages.dropna().withColumn(
            "user_message", concat(lit("Transcript:\n"), "transcript")
        )
        parsed = read_object_replies(
            _with_span_sums(model.answer(prompts, task)), ["summary"]
        )
        return parsed.filter("parse_status = 'ok'")

    passage_bytes = (
        passage_bytes or (message_bytes(model, task) or PASSAGE_BYTES) - QUOTING_BYTES
    )
    return judge_in_passages(
        transcripts, "transcript", passage_bytes, classify_passages, _combine_passages
    )


def score_replies(replies: DataFrame) -> DataFrame:
    """Replace the logged ``reply``, ``tokens`` and ``logprobs`` columns with a summary, labels and confidence scores.

    Each score is the geometric mean probability of the tokens that overlap a span of the reply: the full reply
    (``conf_total``), the rationale before the JSON (``conf_rationale``), or the value of ``is_ai_related``
    (``conf_classification``). Invalid log-probabilities are skipped. All three are null unless the tokens concatenate
    to the reply, and the last two are also null if the reply cannot be parsed.
    """
    parsed = read_object_replies(_with_span_sums(replies), ["summary"])
    scores = {
        name: expr(f"exp(try_divide({name}.total, {name}.n))") for name in CONFIDENCES
    }
    scores.update(
        {
            name: when(col("parse_status") == "ok", scores[name])
            for name in CONFIDENCES[1:]
        }
    )
    passthrough_columns = replies.drop("reply", "tokens", "logprobs").columns
    return parsed.withColumns(scores).select(
        *passthrough_columns, "summary", *LABELS, "parse_status", *CONFIDENCES
    )


def _with_span_sums(replies: DataFrame) -> DataFrame:
    """Add the count (``n``) and sum (``total``) of the valid log-probabilities in each confidence score's span."""
    has_fence = size(split("reply", "```", 3)) == 3

    def extract_up_to_payload(group: int) -> Column:
        fenced, bare = (
            regexp_extract("reply", pattern, group)
            for pattern in (_UP_TO_FENCED_PAYLOAD, _UP_TO_BARE_PAYLOAD)
        )
        return when(has_fence, fenced).otherwise(bare)

    annotated = replies.withColumn("_reasoned", length(extract_up_to_payload(1)))
    payload = substr(extract_up_to_payload(0), col("_reasoned") + 1)
    annotated = with_column_no_pushdown(
        annotated, "_verdict", regexp_extract(payload, _UP_TO_LAST_VERDICT, 0)
    )
    label_end = "_reasoned + length(_verdict)"
    label_start = f"{label_end} - CASE right(_verdict, 4) WHEN '' THEN 0 WHEN 'true' THEN 4 ELSE 5 END"
    spans = [("0", "length(reply)"), ("0", "_reasoned"), (label_start, label_end)]
    is_aligned = expr(
        "array_size(tokens) = array_size(logprobs) AND forall(tokens, token -> token IS NOT NULL)"
        " AND array_join(tokens, '') = reply"
    )
    sums = struct(
        *(_span_sum(*span).alias(name) for name, span in zip(CONFIDENCES, spans))
    )
    return with_column_no_pushdown(annotated, "_sums", when(is_aligned, sums)).select(
        *replies.columns, "_sums.*"
    )


def _span_sum(start: str, end: str) -> Column:
    """Count and sum the valid log-probabilities in a span, tracking its offsets relative to the current token."""
    include_token = "greatest(s.start, 0) < least(s.end, length(t.tokens)) AND t.logprobs <= 0 AND t.logprobs > double('-inf')"
    return expr(
        f"""aggregate(
            arrays_zip(tokens, logprobs),
            ({start} AS start, {end} AS end, 0 AS n, 0D AS total),
            (s, t) -> (s.start - length(t.tokens) AS start, s.end - length(t.tokens) AS end,
                       s.n + if({include_token}, 1, 0) AS n, s.total + if({include_token}, t.logprobs, 0) AS total))"""
    )


def _combine_passages(passages: GroupedData) -> DataFrame:
    combined = passages.agg(
        expr(
            "concat_ws(' ', sort_array(collect_list(struct(passage_no, summary))).summary) AS summary"
        ),
        *(expr(f"any({flag}) AS {flag}") for flag in FLAG_LABELS),
        expr("flatten(collect_list(array_distinct(topics))) AS topics"),
        expr("flatten(collect_list(array_distinct(keywords))) AS keywords"),
        *(
            expr(f"exp(try_divide(sum({name}.total), sum({name}.n))) AS {name}")
            for name in CONFIDENCES
        ),
    )
    limits = {"topics": tasks.MAX_TOPICS, "keywords": tasks.MAX_GROUP_KEYWORDS}
    return combined.withColumns(
        {name: most_frequent(name, limit) for name, limit in limits.items()}
    )
