"""The vLLM engine for ``HostedModel``."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import TaskContext

from commentlens.models.base import Task
from commentlens.models.hosted import Generate, Reply


@dataclass(frozen=True)
class VllmEngine:
    """Runs a chat model with vLLM at temperature 0. ``name`` is the model id or path; executors need ``vllm``.

    Prompts are deduplicated within each batch. The operators keep every prompt within ``max_model_len``.
    """

    name: str
    quantization: str | None = None
    gpu_memory_utilization: float = 0.9
    max_model_len: int = 8192
    trust_remote_code: bool = False

    def load(self) -> Generate:
        _use_assigned_gpus()
        try:
            import vllm
        except ImportError as error:
            raise ImportError(
                f"Running {self.name} needs the vllm package on every executor."
            ) from error
        llm = vllm.LLM(
            self.name,
            quantization=self.quantization,
            gpu_memory_utilization=self.gpu_memory_utilization,
            max_model_len=self.max_model_len,
            trust_remote_code=self.trust_remote_code,
            enable_prefix_caching=True,
        )

        def generate(task: Task, messages: list[str]) -> list[Reply]:
            unique_messages = list(dict.fromkeys(messages))
            sampling_params = vllm.SamplingParams(
                temperature=0,
                max_tokens=task.max_tokens,
                logprobs=0 if task.kind == "score" else None,
            )
            results = llm.chat(
                [_build_messages(task, message) for message in unique_messages],
                sampling_params,
                add_generation_prompt=not task.answer_start,
                continue_final_message=bool(task.answer_start),
                use_tqdm=False,
            )
            replies = {
                message: _parse_completion(result.outputs[0])
                for message, result in zip(unique_messages, results)
            }
            return [replies[message] for message in messages]

        return generate


def _use_assigned_gpus() -> None:
    context = TaskContext.get()
    if context and "gpu" in context.resources():
        os.environ["CUDA_VISIBLE_DEVICES"] = ",".join(
            context.resources()["gpu"].addresses
        )


def _build_messages(task: Task, message: str) -> list[dict[str, str]]:
    turns = {
        "system": task.instructions,
        "user": message,
        "assistant": task.answer_start,
    }
    return [
        {"role": role, "content": content} for role, content in turns.items() if content
    ]


def _parse_completion(completion) -> Reply:
    if not completion.logprobs:
        return Reply(completion.text)
    tokens = [
        logprobs[token_id]
        for token_id, logprobs in zip(completion.token_ids, completion.logprobs)
    ]
    return Reply(
        completion.text,
        [token.decoded_token for token in tokens],
        [token.logprob for token in tokens],
    )
