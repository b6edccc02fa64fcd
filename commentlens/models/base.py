"""Model interfaces used by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame

Kind = Literal["screen", "label_each", "label_group", "score"]


@dataclass(frozen=True)
class Task:
    """The prompt settings shared by all rows, and the kind of reply expected."""

    kind: Kind
    instructions: str
    max_tokens: int
    topics: Sequence[str] = ()
    answer_start: str = ""


class Model(Protocol):
    """Interface for generating replies to a DataFrame of prompts."""

    def answer(self, prompts: DataFrame, task: Task) -> DataFrame:
        """Return ``prompts`` with a ``reply`` column added, one output row per input row.

        Every prompt has a ``user_message``. Screening prompts also include the comment's columns, and labelling
        prompts include ``texts``, the list of texts quoted in the message.
        """


class LanguageDetector(Protocol):
    """Interface for detecting the language of each text in a DataFrame."""

    def detect(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``detected_language`` column for ``text``, null where the text is blank."""
