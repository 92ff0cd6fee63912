"""Normalize JSON chat records to canonical turns, selecting a layout by schema fingerprint.

A record's *field paths* identify its leaf fields, such as ``prompt`` or ``messages[].role``. Paths
declared by any layout are sorted and hashed, so metadata and key order do not affect the result.
The hash selects a ``Layout``: a declarative mapping from fields to turns. The conversion is a
single pass of built-in Spark functions over each row, with no shuffle and no Python worker.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import once, with_struct_fields_once

TURNS_TYPE = "array<struct<role: string, text: string>>"
MALFORMED, UNMAPPED = "malformed", "unmapped"
PARAGRAPH_SEPARATOR = "\n\n"
# Matches one token of a variant schema string: a field name, a type, or the end of a nested type.
SCHEMA_TOKEN_PATTERN = r"(?:`(?:[^`]++|``)*+`|\w+): |[A-Z]+<?|>"
# Path suffix for a field whose type differs between array elements.
MIXED_TYPE_MARKER = "*"

FieldPathSets = list[frozenset[str]]


def _combine_path_sets(choices: Sequence[FieldPathSets]) -> FieldPathSets:
    return [frozenset().union(*combination) for combination in product(*choices)]


def _join_path(parent: str, path: str) -> str:
    return parent + path if path.startswith("[") else f"{parent}.{path}"


def _normalize_field_path(path: str) -> frozenset[str]:
    """Return the path as a singleton set, with array indices such as ``[0]`` replaced by ``[]``."""
    return frozenset([re.sub(r"\[\d+\]", "[]", path)])


def _get_field(node: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(node, _join_path("$", path), kind)


def _extract_text(node: Column, path: str) -> Column:
    """Read a string field, or concatenate the ``text`` fields of an array of content parts."""
    parts = F.transform(
        _get_field(node, path, "array<variant>"), lambda part: _get_field(part, "text")
    )
    return F.coalesce(F.array_join(parts, ""), _get_field(node, path))


def _extract_extra_paragraphs(node: Column, paths: Sequence[str]) -> list[Column]:
    """Read each field as a paragraph, or null if empty. Non-strings are serialized as JSON."""
    return [F.nullif(_get_field(node, path), F.lit("")) for path in paths]


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed ``role``, built from the ``text`` field plus ``extras`` as paragraphs.

    An ``optional`` turn is omitted if its field is missing, null or empty. With ``in_parts``, the
    field may also be an array of content parts, whose ``text`` fields are concatenated.
    """

    role: str
    text: str
    extras: Sequence[str] = ()
    optional: bool = False
    in_parts: bool = False

    def shapes(self) -> FieldPathSets:
        """Return the sets of field paths that this part accepts."""
        text_shapes = [_normalize_field_path(self.text)] + [
            _normalize_field_path(f"{self.text}[].text")
        ] * self.in_parts
        extra_shapes = (
            [frozenset(), _normalize_field_path(name)] for name in self.extras
        )
        return (
            _combine_path_sets([text_shapes, *extra_shapes])
            + [frozenset()] * self.optional
        )

    def turns(self, node: Column) -> Column:
        main_text = (_extract_text if self.in_parts else _get_field)(node, self.text)
        text = F.concat_ws(
            PARAGRAPH_SEPARATOR,
            main_text,
            *_extract_extra_paragraphs(node, self.extras),
        )
        turns = F.array(F.struct(F.lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Message:
    """A turn whose role is read from the ``role`` field and normalized through ``aliases``.

    Its ``text`` is a string or an array of content parts, whose ``text`` fields are concatenated.
    Each element of the ``calls`` array is appended as a JSON paragraph to preserve tool calls.
    """

    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    calls: str | None = None

    def shapes(self) -> FieldPathSets:
        return [
            frozenset([self.role, self.text + suffix])
            for suffix in ("", "[].text", MIXED_TYPE_MARKER)
        ]

    def turns(self, node: Column) -> Column:
        role = raw_role = F.coalesce(_get_field(node, self.role), F.lit(""))
        for alias, canonical in self.aliases.items():
            role = F.when(raw_role == alias, canonical).otherwise(role)
        text = F.coalesce(_extract_text(node, self.text), F.lit(""))
        if self.calls:
            tool_calls = _get_field(node, self.calls, "array<string>")
            text = F.concat_ws(
                PARAGRAPH_SEPARATOR, F.array_remove(F.array(text), ""), tool_calls
            )
        return F.array(F.struct(role.alias("role"), text.alias("text")))


@dataclass(frozen=True)
class ForEach:
    """Applies ``parts`` to each element of the array at ``path`` and concatenates the turns.

    An ``optional`` array may be missing or hold other data, so elements without text are skipped.
    """

    path: str
    parts: Sequence["Turn | Message | Each"]
    optional: bool = False

    def shapes(self) -> FieldPathSets:
        item_shapes = _combine_path_sets([part.shapes() for part in self.parts])
        nested_shapes = [
            frozenset(_join_path(f"{self.path}[]", path) for path in shape)
            for shape in item_shapes
        ]
        return nested_shapes + [frozenset()] * self.optional

    def turns(self, node: Column) -> Column:
        items = _get_field(node, self.path, "array<variant>")
        turns = F.transform(
            items, lambda item: F.concat(*(part.turns(item) for part in self.parts))
        )
        if self.optional:
            turns = F.filter(
                turns,
                lambda item_turns: F.exists(
                    item_turns, lambda turn: turn["text"] != ""
                ),
            )
        return F.coalesce(F.flatten(turns), F.array())


@dataclass(frozen=True)
class OneOf:
    """Mutually exclusive optional ``parts``, such as alternative formats of the same field."""

    parts: Sequence[Turn | ForEach]

    def __post_init__(self) -> None:
        if not all(part.optional for part in self.parts):
            raise ValueError("alternatives must be optional")

    def shapes(self) -> FieldPathSets:
        return list(
            dict.fromkeys(shape for part in self.parts for shape in part.shapes())
        )

    def turns(self, node: Column) -> Column:
        return F.concat(*(part.turns(node) for part in self.parts))


@dataclass(frozen=True)
class Layout:
    """A record format whose turns are produced by its ``parts``, in order.

    ``redundant`` paths are used by other layouts; in this one they are allowed but ignored.
    """

    name: str
    parts: Sequence[Turn | Message | ForEach | OneOf]
    redundant: Sequence[str] = ()

    def shapes(self) -> FieldPathSets:
        redundant_shapes = ([frozenset(), frozenset([path])] for path in self.redundant)
        return _combine_path_sets(
            [*(part.shapes() for part in self.parts), *redundant_shapes]
        )


SYSTEM_TURN = Turn("system", "system", optional=True, in_parts=True)
DEFAULT_MESSAGE = Message("role", "content", calls="tool_calls")
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
NAMED_TURN_PAIR = (Turn("user", "user"), Turn("assistant", "assistant"))
POSITIONAL_TURN_PAIR = (Turn("user", "[0]"), Turn("assistant", "[1]"))
HISTORY_TURNS = OneOf(
    [
        ForEach("history", parts, optional=True)
        for parts in (NAMED_TURN_PAIR, POSITIONAL_TURN_PAIR, [DEFAULT_MESSAGE])
    ]
)
LAYOUTS = (
    Layout(
        "messages",
        [SYSTEM_TURN, ForEach("messages", [DEFAULT_MESSAGE])],
        redundant=["prompt"],
    ),
    Layout(
        "speakers",
        [
            SYSTEM_TURN,
            ForEach("conversations", [Message("from", "value", ROLE_ALIASES)]),
        ],
    ),
    Layout("contents", [ForEach("contents", [Message("role", "parts", ROLE_ALIASES)])]),
    Layout("exchanges", [SYSTEM_TURN, ForEach("dialog.exchanges", NAMED_TURN_PAIR)]),
    Layout(
        "prompt_messages",
        [
            ForEach("prompt", [DEFAULT_MESSAGE]),
            ForEach("completion", [DEFAULT_MESSAGE]),
        ],
    ),
    Layout(
        "prompt_completion",
        [SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [
            SYSTEM_TURN,
            HISTORY_TURNS,
            Turn("user", "prompt"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "question_answer",
        [Turn("user", "question", ["context"]), Turn("assistant", "answer")],
    ),
    Layout(
        "instruction",
        [
            SYSTEM_TURN,
            HISTORY_TURNS,
            Turn("user", "instruction", extras=["input"]),
            Turn("assistant", "output"),
        ],
    ),
)


def extract_field_paths(record: Column) -> Column:
    """Return the sorted paths of a parsed record's leaves at any depth; ``[]`` marks an array."""

    def make_state(stack: Column, path: Column, leaves: Column) -> Column:
        return F.struct(stack.alias("open"), path.alias("path"), leaves.alias("leaves"))

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["open"]
        path = state["path"]
        leaves = state["leaves"]
        pushed_stack = F.array_prepend(stack, path)
        parent_path = F.nullif(F.get(stack, 0), F.lit(""))
        field_path = F.concat_ws(".", parent_path, F.left(token, F.length(token) - 2))
        leaf = F.when(
            token == "VARIANT", F.concat(path, F.lit(MIXED_TYPE_MARKER))
        ).otherwise(path)
        return (
            F.when(token.endswith(": "), make_state(stack, field_path, leaves))
            .when(token == "OBJECT<", make_state(pushed_stack, path, leaves))
            .when(
                token == "ARRAY<",
                make_state(pushed_stack, F.concat(path, F.lit("[]")), leaves),
            )
            .when(
                token == ">", make_state(F.slice(stack, 2, F.size(stack)), path, leaves)
            )
            .otherwise(make_state(stack, path, F.array_append(leaves, leaf)))
        )

    tokens = F.regexp_extract_all(
        F.schema_of_variant(record), F.lit(SCHEMA_TOKEN_PATTERN), 0
    )
    empty_array = F.array().cast("array<string>")
    return F.sort_array(
        F.aggregate(
            tokens, make_state(empty_array, F.lit(""), empty_array), consume_token
        )["leaves"]
    )


def _index_layouts_by_paths(layouts: Sequence[Layout]) -> dict[frozenset[str], str]:
    name_by_shape = {}
    for layout in layouts:
        for shape in filter(None, layout.shapes()):
            if name_by_shape.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"{name_by_shape[shape]} and {layout.name} both claim {sorted(shape)}"
                )
    return name_by_shape


def _normalize_record(record: Column, layouts: Sequence[Layout]) -> Column:
    """Return a struct of a parsed record's ``fingerprint``, ``layout`` and ``turns``."""
    name_by_shape = _index_layouts_by_paths(layouts)
    known_paths = F.lit(sorted(frozenset().union(*name_by_shape)))
    hashes = F.array(
        *(F.xxhash64(F.lit(" ".join(sorted(shape)))) for shape in name_by_shape)
    )
    name_by_fingerprint = F.map_from_arrays(hashes, F.lit(list(name_by_shape.values())))

    def convert(fingerprint: Column) -> Column:
        layout_name = F.try_element_at(name_by_fingerprint, fingerprint)
        turns = F.lit(None).cast(TURNS_TYPE)
        for layout in layouts:
            layout_turns = F.concat(*(part.turns(record) for part in layout.parts))
            turns = F.when(layout_name == layout.name, layout_turns).otherwise(turns)
        layout_label = F.when(record.isNull(), MALFORMED).otherwise(
            F.coalesce(layout_name, F.lit(UNMAPPED))
        )
        fields = {"fingerprint": fingerprint, "layout": layout_label, "turns": turns}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    paths = F.array_intersect(known_paths, extract_field_paths(record))
    return once(F.xxhash64(F.array_join(F.sort_array(paths), " ")), convert)


def _parse_record(records_df: DataFrame, record_col: str) -> Column:
    column = F.col(record_col)
    is_parsed = records_df.select(column).dtypes[0][1] == "variant"
    return column if is_parsed else F.try_parse_json(column)


def add_canonical_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` from ``record_col``, a JSON string or variant.

    Each turn has a ``role`` and a ``text``; nulls in either become empty strings. Records that are
    null, empty or rejected by Spark's JSON parser are labelled ``malformed``. Records that match no
    layout, or mix two, are labelled ``unmapped``. Both are retained with null turns. Ambiguous
    layout definitions raise ``ValueError``. Each record is converted whole and independently, so
    duplicate rows are preserved. Existing columns with the output names are overwritten.
    """
    normalized = once(
        _parse_record(records_df, record_col),
        lambda parsed: _normalize_record(parsed, layouts),
    )
    return with_struct_fields_once(records_df, normalized)


def count_records_by_schema(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Return ``paths, layout, n_records`` per schema, to help identify missing layouts."""

    def describe_schema(parsed: Column) -> Column:
        layout = _normalize_record(parsed, layouts)["layout"]
        return F.struct(
            extract_field_paths(parsed).alias("paths"), layout.alias("layout")
        )

    schemas_df = records_df.select(
        F.inline(F.array(once(_parse_record(records_df, record_col), describe_schema)))
    )
    return schemas_df.groupBy("paths", "layout").agg(F.count("*").alias("n_records"))
