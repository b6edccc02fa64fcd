"""Column expressions for topic and keyword arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def distinct_entries(entries: Column | str) -> Column:
    """Deduplicate an array and drop its null elements. A null array becomes an empty array."""
    return array_except(coalesce(entries, array()), array(lit(None)))


def distinct_lowercase(entries: Column | str) -> Column:
    """Lowercase each element, then apply ``distinct_entries``."""
    return distinct_entries(transform(entries, lower))


def most_frequent(entries: Column | str, n: int) -> Column:
    """Return the ``n`` most frequent elements of a null-free array, breaking ties by ascending code point order."""
    sort_keys = transform(
        array_distinct(entries),
        lambda entry: struct(size(array_remove(entries, entry)), entry.alias("entry")),
    )
    return F.slice(sort_array(sort_keys)["entry"], 1, n)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
