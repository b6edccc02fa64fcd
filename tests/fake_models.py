"""Model test doubles that record prompts, inject failures, or stub libraries that are not installed."""

import json
import sys
import types
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.functions import lit

from commentlens.models.detectors import FastTextIdentifier
from commentlens.models.engines import VllmEngine

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


class SpyModel:
    """Wraps a model, records its prompts, and raises ``SimulatedJobFailure`` once ``max_calls`` is exceeded."""

    def __init__(self, model, max_calls=None):
        self.model = model
        self.calls = max_calls
        self.prompts = []

    def answer(self, prompts, task):
        if self.calls == 0:
            raise SimulatedJobFailure
        self.calls = self.calls and self.calls - 1
        self.task = task
        self.prompts += prompts.collect()
        return self.model.answer(prompts, task)

    def row_numbers(self):
        return sorted(
            member.row_no for prompt in self.prompts for member in prompt.members
        )


@dataclass(frozen=True)
class FixedReplyModel:
    """Returns the same reply for every prompt."""

    reply: str

    def answer(self, prompts, task):
        return prompts.withColumn("reply", lit(self.reply))


def note(log_dir, **event):
    Path(log_dir, f"{uuid.uuid4().hex}.note").write_text(json.dumps(event))


def read_logged_events(log_dir, kind):
    events = (json.loads(path.read_text()) for path in Path(log_dir).glob("*.note"))
    return [event for event in events if event["kind"] == kind]


@dataclass(frozen=True)
class StubbedVllmEngine:
    """Runs the real ``VllmEngine`` against a stub ``vllm`` module that logs its calls to the directory ``name``.

    Every reply is built from the ``(text, logprob)`` pairs in ``tokens``, replacing ``LAST`` with the prompt's last word.
    """

    name: str
    tokens: tuple
    max_model_len: int = VllmEngine.max_model_len

    def load(self):
        sys.modules["vllm"] = types.SimpleNamespace(
            LLM=self._start, SamplingParams=dict
        )
        try:
            return VllmEngine(self.name).load()
        finally:
            del sys.modules["vllm"]

    def _start(self, name, **options):
        note(name, kind="load", **options)
        return types.SimpleNamespace(
            chat=self._chat,
            get_tokenizer=lambda: types.SimpleNamespace(encode=str.split),
        )

    def _chat(self, conversations, sampling_params, **options):
        note(
            self.name,
            kind="chat",
            conversations=conversations,
            **sampling_params,
            **options,
        )
        max_prompt_bytes = max(
            len(turns[1]["content"].encode()) for turns in conversations
        )
        if max_prompt_bytes + sampling_params["max_tokens"] > self.max_model_len:
            raise ValueError("The prompt is longer than the context.")
        completions = (
            self._complete(turns[1]["content"], sampling_params)
            for turns in conversations
        )
        return [
            types.SimpleNamespace(outputs=[completion]) for completion in completions
        ]

    def _complete(self, message, sampling_params):
        texts = [
            text.replace("LAST", message.split()[-1].strip('"'))
            for text, _ in self.tokens
        ]
        token_logprobs = [
            {
                token_id: types.SimpleNamespace(
                    decoded_token=texts[token_id], logprob=logprob
                )
            }
            for token_id, (_, logprob) in enumerate(self.tokens)
        ]
        logprobs = None if sampling_params["logprobs"] is None else token_logprobs
        return types.SimpleNamespace(
            text="".join(texts), token_ids=range(len(texts)), logprobs=logprobs
        )


@dataclass(frozen=True)
class StubbedFastTextIdentifier:
    """Runs the real ``FastTextIdentifier`` against a ``fasttext`` stub that labels each text with its last word."""

    name: str = "made-up.bin"

    def load(self):
        sys.modules["fasttext"] = types.SimpleNamespace(load_model=lambda path: self)
        try:
            return FastTextIdentifier(self.name).load()
        finally:
            del sys.modules["fasttext"]

    def predict(self, texts, k):
        return [[f"__label__{text.split(' ')[-1]}"] * k for text in texts], [
            [1.0]
        ] * len(texts)
