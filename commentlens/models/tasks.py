"""Default instructions for each prompt type."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from commentlens.models.base import Kind, Task

# Comment-level topic guide: maps each topic name used in saved labels to its description.
COMMENT_TOPICS = {
    "scientific progress": "what the technology has newly become able to do, or helps to discover",
    "productivity and workplace efficiency": "getting more work done with it",
    "labor displacement": "people losing their livelihood to it",
    "education and learning": "its place in schools and in study",
    "creativity": "making pictures, songs or stories with it",
    "regulation and governance": "what courts and lawmakers do or should do about it",
    "AI ethics": "whether it is fair and is built responsibly",
    "existential risk / AGI concerns": "machines outgrowing or endangering humanity",
    "misinformation and deepfakes": "using it to deceive",
    "geopolitical competition": "countries racing each other for it",
    "everyday AI applications": "using it in private life",
}

# Video-level topic guide: maps each topic name used in saved labels to its description.
VIDEO_TOPICS = {
    "war": "armies, weapons and armed conflict",
    "robots": "machines that act by themselves in factories, homes or streets",
    "art/video/audio": "making or editing pictures, film and sound",
    "programming": "writing software",
    "devices/softwares": "gadgets and apps that people buy or use",
    "jobs": "employment and careers",
    "AI celebrities or companies": "the well-known people and firms of the field",
    "AI models": "a particular model, and what it can do",
    "games": "playing or building computer games",
    "fears": "dread of where the technology leads",
    "regulamentation or laws": "rules that bind its makers and users",
    "politics": "parties, campaigns and those in power",
    "environment": "nature, the climate and the use of resources",
    "hardware": "processors and data centres",
    "science": "research in any discipline",
    "investment in AI": "shares, valuations and who finances the field",
    "business/money": "making an income or running a firm",
    "religion/spirituality": "faith and the soul",
    "tutorial/general use": "how to use it, other than for code or art",
}

# Synthetic few-shot examples. Each entry is
# (texts, reasoning, (keywords, topics, is_ai_related, is_ai_generated_content)).
_COMMENT_EXAMPLES = [
    (
        [
            "Our agency let both illustrators go and has an image model draw the posters now"
        ],
        "",
        (
            ["illustrators", "image model", "posters"],
            ["labor displacement", "creativity"],
            True,
            True,
        ),
    ),
    (
        ["Alguém sabe o nome da praia que aparece no final?"],
        "",
        (["praia"], [], False, False),
    ),
]
_GROUP_EXAMPLES = [
    (
        [
            "The assistant wrote my whole test suite over lunch",
            "It still invents functions that do not exist",
            "Who will hire junior developers after this?",
            "Uso todo dia para revisar código",
            "first",
        ],
        "Most of these viewers use an AI assistant to write software, and one worries about entry-level work.",
        (
            ["assistant", "test suite", "functions", "junior developers", "código"],
            ["programming", "jobs"],
            True,
            False,
        ),
    ),
    (
        [
            "My loaf came out flat again",
            "Try a longer rise in the fridge",
            "Que crosta linda!",
            "Does rye flour work too?",
            "Baked it twice this week",
        ],
        "These viewers are trading advice on baking bread. Nobody brings up artificial intelligence.",
        (["loaf", "rise", "crosta", "rye flour", "baking"], [], False, False),
    ),
]

MAX_TOPICS = 3
MAX_GROUP_KEYWORDS = 10
SCREEN_REPLY_TOKENS = 64
LABEL_REPLY_TOKENS = 512

SCREEN = Task(
    "screen",
    "You moderate the comments under online videos. Note briefly what suggests advertising, fraud or a bot, if "
    "anything. Then end with two lines: 'Language:' and the English name of the comment's main language, and "
    "'Spam:' with yes or no.",
    SCREEN_REPLY_TOKENS,
    answer_start="Analysis:\n- Indicators:",
)


def build_topic_guide(topics: Iterable[str]) -> dict[str, str]:
    """Map each topic to its default description, or to a placeholder if it has none."""
    descriptions = {**COMMENT_TOPICS, **VIDEO_TOPICS}
    return {
        topic: descriptions.get(topic, "what its name says") for topic in sorted(topics)
    }


def label_each(guide: Mapping[str, str] = COMMENT_TOPICS) -> Task:
    """Build the task that labels each numbered text in a prompt. The reply is a JSON array."""
    instructions = (
        "You code texts from online videos for a study of how people talk about artificial intelligence. Judge each "
        "numbered text by itself. Reply with nothing but a JSON array that has one object per text, in the order of "
        "their numbers. Each object has these fields:\n"
    )
    texts = [text for (text,), _, _ in _COMMENT_EXAMPLES]
    reply = f"[{', '.join(_format_example_answer(guide, *labels) for _, _, labels in _COMMENT_EXAMPLES)}]"
    return _build_label_task(
        "label_each",
        instructions,
        "a few",
        "one to three",
        guide,
        [_format_example(texts, reply)],
    )


def label_group(guide: Mapping[str, str] = VIDEO_TOPICS) -> Task:
    """Build the task that labels a prompt's comments as one group. The reply is reasoning, then a JSON object."""
    instructions = (
        "The numbered comments all stand under one online video. Work out in two or three sentences what its "
        "audience is discussing. Then give one JSON object in a fenced code block, with these fields:\n"
    )
    examples = [
        _format_example(
            texts,
            f"{reasoning}\n```json\n{_format_example_answer(guide, *labels)}\n```",
        )
        for texts, reasoning, labels in _GROUP_EXAMPLES
    ]
    return _build_label_task(
        "label_group", instructions, "five to ten", "up to three", guide, examples
    )


def score(guide: Mapping[str, str] = VIDEO_TOPICS) -> Task:
    """Build the task that summarizes and labels a transcript. The reply is reasoning, then a JSON object."""
    instructions = (
        "You are given the transcript of an online video, or one part of it. Work out in two or three sentences "
        "whether it deals with artificial intelligence. Then give one JSON object between ``` marks, with these "
        'fields:\n"summary": what is said, in one sentence.\n'
    )
    return _build_label_task("score", instructions, "five to ten", "up to three", guide)


def _format_example(texts: Iterable[str], reply: str) -> str:
    lines = "".join(f'{number}. "{text}"\n' for number, text in enumerate(texts, 1))
    return f"\nFor example, given\nComments:\n{lines}you would reply\n{reply}"


def _format_example_answer(
    guide: Mapping[str, str],
    keywords: list[str],
    topics: list[str],
    is_ai_related: bool,
    is_ai_generated: bool,
) -> str:
    answer = {
        "keywords": keywords,
        "is_ai_related": is_ai_related,
        "is_ai_generated_content": is_ai_generated,
    }
    return json.dumps(
        {**answer, "topics": [topic for topic in topics if topic in guide]},
        ensure_ascii=False,
    )


def _build_label_task(
    kind: Kind,
    preamble: str,
    n_keywords: str,
    n_topics: str,
    guide: Mapping[str, str],
    examples: Iterable[str] = (),
) -> Task:
    fields = [
        f'"keywords": a list of {n_keywords} telling words or phrases.',
        '"is_ai_related": true if the subject is artificial intelligence, else false.',
        '"is_ai_generated_content": true if the subject involves machine-made images, sound or text, else false.',
        f'"topics": a list of {n_topics} of these names, spelled exactly so:',
        *(
            f'  "{topic}", for {description}'
            for topic, description in sorted(guide.items())
        ),
        *examples,
    ]
    return Task(kind, preamble + "\n".join(fields), LABEL_REPLY_TOKENS, tuple(guide))
