"""Settings for the labelling job."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

from commentlens.models import tasks
from commentlens.models.base import Model, Task
from commentlens.models.engines import VllmEngine
from commentlens.models.hosted import HostedModel
from commentlens.models.offline import CueTermModel
from commentlens.operators.labeling import COMMENTS_PER_PROMPT
from commentlens.operators.selection import COMMENTS_PER_VIDEO
from commentlens.sources import files
from commentlens.sources.dataset import SCHEMAS

CUE_TERMS_PREFIX = "cue-terms:"


@dataclass(frozen=True)
class LabelSettings:
    """Input, output, prompt, model and checkpoint settings for the labelling job.

    Attributes:
        input_file: Path to the comments, as a saved table or Parquet.
        output_file: Directory of the label table.
        prompt_file: Text file that overrides the default instructions.
        model_id: A chat model for vLLM, or ``cue-terms:PATH`` for the offline model with that word list.
        chunk_size: Approximate number of prompts per checkpoint, across the cluster.
        min_saves: Minimum number of checkpoints, regardless of how few rows are pending.
        row_limit: Maximum number of input rows to consider, in load order; 0 or less means no limit.
    """

    input_file: str = "data/clean_comments"
    output_file: str = "data/labels"
    prompt_file: str | None = None
    model_id: str | None = None
    max_new_tokens: int = tasks.LABEL_REPLY_TOKENS
    quantization: str = "none"
    gpu_memory_utilization: float = VllmEngine.gpu_memory_utilization
    max_model_len: int = VllmEngine.max_model_len
    comments_per_video: int = COMMENTS_PER_VIDEO
    comments_per_prompt: int = COMMENTS_PER_PROMPT
    chunk_size: int = 1_000_000
    min_saves: int = 1
    row_limit: int = 0

    def __post_init__(self) -> None:
        for name in (
            "max_new_tokens",
            "comments_per_video",
            "comments_per_prompt",
            "chunk_size",
            "min_saves",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"The setting {name} must be at least 1.")

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> LabelSettings:
        """Load a JSON or YAML file. Missing and null settings use their defaults; unknown ones raise an error."""
        text = files.read_text(spark, path)
        config = (
            json.loads(text) if path.endswith(".json") else _parse_yaml(text)
        ) or {}
        unknown_keys = sorted(set(config) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}.")
        return cls(
            **{name: value for name, value in config.items() if value is not None}
        )

    def task(self, spark: SparkSession, base_task: Task | None = None) -> Task:
        """Return ``base_task`` (per-comment labelling by default) with the configured prompt and token limit."""
        task = replace(base_task or tasks.label_each(), max_tokens=self.max_new_tokens)
        return (
            replace(task, instructions=files.read_text(spark, self.prompt_file))
            if self.prompt_file
            else task
        )

    def model(self, spark: SparkSession) -> Model:
        """Build the model for ``model_id``. Chat model weights load lazily, on an executor's first prompt."""
        if not self.model_id:
            raise ValueError(
                f"Set model_id to a chat model, or to {CUE_TERMS_PREFIX}PATH for the offline model."
            )
        if self.model_id.startswith(CUE_TERMS_PREFIX):
            path = self.model_id.removeprefix(CUE_TERMS_PREFIX)
            return CueTermModel(spark.read.schema(SCHEMAS["cue_terms"]).parquet(path))
        quantization = None if self.quantization == "none" else self.quantization
        return HostedModel(
            VllmEngine(
                self.model_id,
                quantization,
                self.gpu_memory_utilization,
                self.max_model_len,
            )
        )


def _parse_yaml(text: str) -> dict | None:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML settings need the PyYAML package; a .json file works without it."
        ) from error
    return yaml.safe_load(text)
