"""Build the user messages for the screening and labelling prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substring,
    transform,
)

from commentlens.functions.text import null_to_empty

# Maximum comment length in prompts for an external screening service, to fit a small model's context window.
SCREEN_PROMPT_CHARS = 400


def build_screen_prompt(
    text: Column | str, max_chars: int | None = SCREEN_PROMPT_CHARS
) -> Column:
    """Build a single-line screening prompt for one comment. ``max_chars=None`` disables truncation."""
    excerpt = (
        null_to_empty(text)
        if max_chars is None
        else substring(null_to_empty(text), 1, max_chars)
    )
    return concat(lit('Analyze: "'), replace(excerpt, lit("\n"), lit(" ")), lit('"'))


def build_batch_prompt(texts: Column | str, heading: str = "Comments:") -> Column:
    """Build a prompt from a heading and quoted texts numbered from 1. Texts are not escaped or truncated."""

    def format_line(text: Column, index: Column) -> Column:
        return concat(
            lit("\n"),
            (index + 1).cast("string"),
            lit('. "'),
            null_to_empty(text),
            lit('"'),
        )

    return concat_ws("", lit(heading), transform(texts, format_line))


def on_one_line(text: Column | str) -> Column:
    """Replace line breaks with spaces so an embedded numbered list is not mistaken for additional comments."""
    return regexp_replace(null_to_empty(text), r"\R", " ")
