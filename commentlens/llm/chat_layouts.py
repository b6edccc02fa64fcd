"""Detect the layout of each chat record from its schema fingerprint, and convert it to canonical turns.

A field path identifies a value in a JSON record, with ``[]`` denoting array elements: ``messages[].role``. Only
built-in expressions are used, and records are converted without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from commentlens.functions.literals import sql_array, sql_lookup, sql_string

_NO_TURNS = "CAST(array() AS array<struct<role: string, text: string>>)"


@dataclass(frozen=True)
class Field:
    """Maps a field to one turn with a fixed role. Any text at the ``addition`` path is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    is_optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.is_optional else [self.path]

    def all_paths(self) -> list[str]:
        return [self.path, self.addition] if self.addition else [self.path]

    def turns(self) -> str:
        text = _text_at("value", self.path)
        suffix = (
            f"nullif({_text_at('value', self.addition)}, '')"
            if self.addition
            else "NULL"
        )
        turn = f"array(({sql_string(self.role)} AS role, concat_ws('\\n\\n', {text}, {suffix}) AS text))"
        return f"if({text} IS NULL, {_NO_TURNS}, {turn})" if self.is_optional else turn


@dataclass(frozen=True)
class MessageList:
    """Maps each element of the array at ``path`` to a turn. ``role_names`` maps source roles to canonical roles."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def all_paths(self) -> list[str]:
        return self.required_paths()

    def turns(self) -> str:
        role = _text_at("message", self.role)
        turn = f"""(
            coalesce({sql_lookup(role, self.role_names)}, {role}, '') AS role,
            coalesce({_text_at("message", self.text)}, '') AS text)"""
        return f"transform({_value_at('value', self.path, 'array<variant>')}, message -> {turn})"


@dataclass(frozen=True)
class Layout:
    """A record layout whose ``parts`` produce turns in order. ``ignored`` lists allowed fields from other layouts."""

    name: str
    parts: Sequence[Field | MessageList]
    ignored: Sequence[str] = ()

    def schemas(self) -> Iterator[list[str]]:
        """Yield every combination of known field paths that this layout accepts, each as a sorted list."""
        required = {path for part in self.parts for path in part.required_paths()}
        optional = {path for part in self.parts for path in part.all_paths()}.union(
            self.ignored
        ) - required
        for n_present in range(len(optional) + 1):
            yield from (
                sorted(required.union(present))
                for present in combinations(sorted(optional), n_present)
            )


_SYSTEM = Field("system", "system", is_optional=True)

# Common layouts in public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM, MessageList("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "message_parts", [_SYSTEM, MessageList("messages", "role", "content[].text")]
    ),
    Layout(
        "speakers",
        [
            _SYSTEM,
            MessageList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "contents",
        [MessageList("contents", "role", "parts[].text", {"model": "assistant"})],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            Field("user", "instruction", addition="input"),
            Field("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            Field("user", "instruction", addition="context"),
            Field("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM, Field("user", "prompt"), Field("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM, Field("user", "prompt"), Field("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM,
            Field("user", "question", addition="context"),
            Field("assistant", "answer"),
        ],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` and return its ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` (role, text).

    The fingerprint determines the layout. It hashes only the nested field paths known to at least one layout, so ids
    and other metadata do not affect it. Matching is exact: a record that is null, is invalid JSON, has no messages, or
    mixes fields from several layouts is retained with a null ``layout`` and null ``turns``.

    Null roles and texts become empty strings, and long texts are not truncated. Duplicate rows and null ``conv_id``
    values are preserved. Empty input produces empty output. Other columns are ignored.
    """
    schemas = [
        (schema, layout.name) for layout in layouts for schema in layout.schemas()
    ]
    if len({tuple(schema) for schema, _ in schemas}) < len(schemas):
        raise ValueError("Two layouts accept the same fields.")
    known_paths = sorted({path for schema, _ in schemas for path in schema})
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    paths = f"sort_array(array_intersect({_leaf_paths('value', depth + 1)}, {sql_array(known_paths)}))"
    layout_cases = " ".join(
        f"WHEN {_fingerprint(sql_array(s))} THEN {sql_string(name)}"
        for s, name in schemas
    )
    turn_cases = " ".join(
        f"WHEN {sql_string(layout.name)} THEN concat({', '.join(part.turns() for part in layout.parts)})"
        for layout in layouts
    )
    # The explode calls block predicate pushdown, which would copy these expensive expressions into downstream filters.
    return (
        records.selectExpr("conv_id", "explode(array(try_parse_json(record))) AS value")
        .selectExpr("*", f"explode(array({_fingerprint(paths)})) AS fingerprint")
        .selectExpr("*", f"CASE fingerprint {layout_cases} END AS layout")
        .selectExpr(
            "conv_id",
            "fingerprint",
            "layout",
            f"explode(array(CASE layout {turn_cases} END)) AS turns",
        )
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ordered ``turns`` array per ``conv_id``.

    Every row becomes a turn, including duplicates. Rows are sorted by ``turn`` with nulls last, then by role and text.
    Null roles and texts become empty strings. Rows with a null ``conv_id`` are dropped. Each conversation becomes one
    training text, so it must fit in a single column value. Other columns are ignored.
    """
    turn = expr(
        "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    )
    grouped = (
        df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(turn)).alias("rows"))
    )
    return grouped.selectExpr(
        "conv_id",
        "transform(rows, row -> (row.role AS role, row.text AS text)) AS turns",
    )


def _fingerprint(paths: str) -> str:
    return f"xxhash64(array_join({paths}, '\\n'))"


def _leaf_paths(value: str, depth: int) -> str:
    """Build SQL that lists a variant's leaf paths by flattening its objects and arrays up to ``depth`` levels."""
    fields = """transform(
        map_entries(try_cast(node.value AS map<string, variant>)),
        entry -> (concat_ws('.', node.path, entry.key) AS path, entry.value AS value))"""
    elements = "transform(try_cast(node.value AS array<variant>), item -> (node.path || '[]' AS path, item AS value))"
    nodes = f"array((string(NULL) AS path, {value} AS value))"
    for _ in range(depth):
        nodes = f"flatten(transform({nodes}, node -> coalesce({fields}, {elements}, array(node))))"
    return f"transform({nodes}, node -> node.path)"


def _value_at(value: str, path: str, data_type: str) -> str:
    return f"try_variant_get({value}, {sql_string(f'$.{path}')}, '{data_type}')"


def _text_at(value: str, path: str) -> str:
    """Build SQL that extracts the text at ``path``, concatenating across array elements."""
    array_path, is_array, subpath = path.partition("[].")
    if not is_array:
        return _value_at(value, path, "string")
    part = f"{value}_part"
    return f"array_join(transform({_value_at(value, array_path, 'array<variant>')}, {part} -> {_text_at(part, subpath)}), '')"
