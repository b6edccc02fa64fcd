"""Render word lists as SQL literals. Spark parses a long list in one call and optimises ``IN`` to a hash lookup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# The dollar sign is escaped because Spark expands ${...} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_string(value: str) -> str:
    return f"'{value.translate(_ESCAPES)}'"


def sql_in(name: str, values: Iterable[str]) -> str:
    """Build a SQL predicate testing whether the column or lambda variable ``name`` is in ``values``."""
    in_list = ", ".join(map(sql_string, sorted(values)))
    return f"({name} IN ({in_list}))" if in_list else "false"


def sql_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(sql_string, values))}) AS array<string>)"


def sql_lookup(name: str, mapping: Mapping[str, str]) -> str:
    """Build a SQL lookup of the column or lambda variable ``name`` in ``mapping``. Missing keys yield null."""
    return f"try_element_at(map_from_arrays({sql_array(mapping)}, {sql_array(mapping.values())}), {name})"
