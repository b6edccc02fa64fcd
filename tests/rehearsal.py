"""A fake engine with rule-based responses, for testing the executor code path."""

from __future__ import annotations

import json
import math
import re
import sys
from collections import Counter

from pyspark import cloudpickle

from commentlens.models.base import Task
from commentlens.models.tasks import MAX_TOPICS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AI_WORDS = frozenset(
    "agi ai algorithm algoritmo artificial chatbot ia llm neural".split()
)
_GENERATED_WORDS = frozenset("deepfake generated gerado sintético synthetic".split())
_STOP_WORDS_BY_LANGUAGE = {
    "English": frozenset("and is it of that the this to was with you".split()),
    "Portuguese": frozenset("com da de do e eu não o os que é".split()),
    "Spanish": frozenset("con el es la las lo los muy pero y yo".split()),
}
_URL_PATTERN = re.compile(r"https?://|\w\w\.[a-z]{3,}\b")


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _guess_labels(task: Task, words: list[str]) -> dict:
    long_word_counts = Counter(word for word in words if len(word) > 4)
    return {
        "keywords": [word for word, _ in long_word_counts.most_common(5)],
        "topics": [
            topic for topic in task.topics if topic.split()[0] in long_word_counts
        ][:MAX_TOPICS],
        "is_ai_related": not _AI_WORDS.isdisjoint(words),
        "is_ai_generated_content": not _GENERATED_WORDS.isdisjoint(words),
    }
