"""Predefined queries over a directory of tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To set the output paths, call the
underlying job directly. The ``*_sql`` modules provide equivalent DuckDB SQL to verify the results independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "collection",
    "screening",
    "labeling",
    "replies",
    "corpus",
    "exploration",
    "topics",
    "reports",
    "streams",
    "learning",
)


def all_queries(
    areas: Sequence[str] = AREAS,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the given modules' public functions by name. Defaults to all queries except those in ``with_models``."""
    return {
        name: member
        for module in (import_module(f"{__name__}.{area}") for area in areas)
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
