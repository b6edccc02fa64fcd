"""Extract JSON from free-form model replies and parse it strictly with Spark.

With a string schema, ``from_json`` returns every value as text, so ``true`` and ``"true"`` are indistinguishable. Each
JSON string is therefore prefixed with a tag before parsing. The first character of a *tagged value* identifies its
type: the tag for a string, ``[`` for an array and ``{`` for an object. A type mismatch affects only that field.

The larger expressions take a column name and are cached, because a job reuses them for every commit.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    equal_null,
    flatten,
    forall,
    from_json,
    get,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    startswith,
    substr,
    substring_index,
    transform,
    when,
)

from commentlens.functions.text import null_to_empty, trim_space

_TAG = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_FENCED = r"(?s)```(?:json)?(.*?)```"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@cache
def list_payload(reply: str) -> Column:
    """Extract the candidate JSON array from the first fenced block, falling back to the outermost brackets."""
    start = coalesce(_first_index_of(reply, "["), _first_index_of(reply, "{"))
    end = coalesce(_last_index_of(reply, "]"), _last_index_of(reply, "}"), lit(0))
    return _extract_fenced_block(
        reply, coalesce(substr(left(reply, end), start), reply)
    )


@cache
def object_payload(reply: str) -> Column:
    """Extract the candidate JSON object from the first fenced block, falling back to the outermost braces."""
    return _extract_fenced_block(
        reply,
        substr(left(reply, _last_index_of(reply, "}")), _first_index_of(reply, "{")),
    )


def _extract_fenced_block(reply: Column | str, fallback: Column) -> Column:
    fenced_block = get(regexp_extract_all(reply, lit(_FENCED), 1), 0)
    return trim_space(coalesce(fenced_block, fallback))


def _first_index_of(text: Column | str, char: str) -> Column:
    return when(contains(text, lit(char)), instr(text, char))


def _last_index_of(text: Column | str, char: str) -> Column:
    return when(
        contains(text, lit(char)),
        length(text) - length(substring_index(text, char, -1)),
    )


@cache
def parse_strictly(payload: str) -> Column:
    """Parse the payload into a tagged value, or return null unless it is exactly one RFC 8259 value.

    Spark ignores trailing text after the first value. To detect it, the payload is wrapped in an array with a sentinel
    that must parse as the second element. The sentinel is an untagged string, so no payload can contain it.
    """
    tagged = regexp_replace(payload, _JSON_STRING, f'"{_TAG}$1"')
    wrapped = from_json(
        concat(lit("["), tagged, lit(',"END"]')), "array<string>", _STRICT
    )

    def unwrap_value(entries: Column) -> Column:
        return when(get(entries, 1) == "END", coalesce(get(entries, 0), lit("null")))

    return get(transform(array(wrapped), unwrap_value), 0)


def is_object(value: Column | str) -> Column:
    return startswith(value, lit("{"))


def is_list(value: Column | str) -> Column:
    return startswith(value, lit("["))


@cache
def kind_of(value: str) -> Column:
    """Return the type of a tagged value (``list``, ``object`` or ``scalar``), or ``invalid`` for null."""
    return (
        when(isnull(value), "invalid")
        .when(is_list(value), "list")
        .when(is_object(value), "object")
        .otherwise("scalar")
    )


@cache
def elements(value: str) -> Column:
    """Return the tagged elements of a JSON array, or null for any other value."""
    return from_json(
        when(is_list(value), null_to_empty(value)), "array<string>", _STRICT
    )


@cache
def fields(value: str, names: tuple[str, ...]) -> Column:
    """Return an object's tagged fields as a struct, or null for non-objects. Duplicate keys keep the last value."""
    tagged_schema = ", ".join(f"{_TAG}{name} string" for name in names)
    parsed = from_json(
        when(is_object(value), null_to_empty(value)), tagged_schema, _STRICT
    )
    return parsed.cast(f"struct<{', '.join(f'{name}: string' for name in names)}>")


@cache
def as_flag(value: str) -> Column:
    """Return true only for the JSON value ``true``."""
    return equal_null(value, lit("true"))


def as_string(value: Column | str) -> Column:
    """Return the untagged text of a JSON string, or null for any other value."""
    return when(startswith(value, lit(_TAG)), substr(value, lit(len(_TAG) + 1)))


@cache
def as_string_list(value: str) -> Column:
    """Parse a JSON array containing only strings. Any other value yields an empty array."""
    strings = array(transform(elements(value), as_string))
    return flatten(F.filter(strings, lambda entries: forall(entries, isnotnull)))
