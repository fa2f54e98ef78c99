"""Normalize prompt, instruction and message records with mixed layouts into a common turn schema.

A record's schema fingerprint is a hash of its nested field paths and selects the mapping used to parse it. Paths
that no layout references are excluded from the hash, so extra metadata doesn't affect layout detection. In a path,
`.` accesses an object field and `[]` accesses array elements. Uses only built-in DataFrame functions, so no Python
runs on the executors.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    sha2,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType


@dataclass(frozen=True)
class TurnMapping:
    """Mapping from record fields to a single turn, or to one turn per element of the array at `each`.

    If `each` is set, the other paths are relative to the array element. Non-empty `text` fields are joined with a
    blank line. The role is either constant or read from `role_field` and mapped through `renamed`. An `optional`
    turn is dropped if it has no text.
    """

    text: Sequence[str]
    role: str = ""
    role_field: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        """Return the field paths this mapping reads, relative to the record root."""
        return {
            f"{self.each}[].{path}" if self.each else path
            for path in (*self.text, self.role_field)
            if path
        }

    def read(self, record: Column) -> Column:
        """Extract turns from a variant record as an array of `role` and `text` structs."""
        elements = (
            _get_variant_field(record, self.each, "array<variant>")
            if self.each
            else array(record)
        )
        turns = transform(
            elements, lambda element: struct(self._role(element), self._text(element))
        )
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns

    def _role(self, element: Column) -> Column:
        role = (
            _get_variant_field(element, self.role_field, "string")
            if self.role_field
            else lit(None)
        )
        mapped_roles = (when(role == old, new) for old, new in self.renamed.items())
        return coalesce(*mapped_roles, role, lit(self.role)).alias("role")

    def _text(self, element: Column) -> Column:
        texts = concat(*(_extract_strings(element, path) for path in self.text))
        return concat_ws("\n\n", array_remove(texts, "")).alias("text")


@dataclass(frozen=True)
class Layout:
    """Ordered turn mappings for one record format. Records may omit the `optional` paths."""

    name: str
    turns: Sequence[TurnMapping]
    optional: Sequence[str] = ()

    def paths(self) -> set[str]:
        """Return all field paths this layout reads."""
        return set().union(*(turn.paths() for turn in self.turns))

    def fingerprints(self) -> Iterator[str]:
        """Yield the schema fingerprint for every combination of optional paths."""
        for omitted in chain.from_iterable(
            combinations(self.optional, n) for n in range(len(self.optional) + 1)
        ):
            yield hashlib.sha256(
                "\n".join(sorted(self.paths() - set(omitted))).encode()
            ).hexdigest()


def _build_single_turn_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    turns = (
        TurnMapping(["system"], "system", optional=True),
        TurnMapping(prompt_paths, "user"),
        TurnMapping([response_path], "assistant"),
    )
    return Layout(name, turns, optional=["system", *prompt_paths[1:]])


# Field names used by common fine-tuning formats.
LAYOUTS = (
    Layout("message", [TurnMapping(["text"], role_field="role")]),
    Layout("messages", [TurnMapping(["content"], role_field="role", each="messages")]),
    Layout(
        "message_parts",
        [
            TurnMapping(
                ["content", "content[].text"], role_field="role", each="messages"
            )
        ],
        optional=["messages[].content"],
    ),
    Layout(
        "speakers",
        [
            TurnMapping(
                ["value"],
                role_field="from",
                renamed={"human": "user", "gpt": "assistant"},
                each="conversations",
            )
        ],
    ),
    _build_single_turn_layout("prompt_completion", ["prompt"], "completion"),
    _build_single_turn_layout("prompt_response", ["prompt"], "response"),
    _build_single_turn_layout("instruction_output", ["instruction", "input"], "output"),
    _build_single_turn_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _build_single_turn_layout("question_answer", ["question", "context"], "answer"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse (`conv_id`, `position`, `record`) rows, replacing `record` with `fingerprint`, `layout` and `turns`.

    A record can be a JSON string, a struct or a variant. Null roles and texts become empty strings. Records that
    are null, malformed or match no layout are kept with null `layout` and `turns`. Raises ValueError if two
    layouts share a fingerprint.
    """
    fingerprints = [list(layout.fingerprints()) for layout in layouts]
    if len(set(chain(*fingerprints))) < sum(map(len, fingerprints)):
        raise ValueError(
            "Two layouts have the same paths, so no record could tell them apart."
        )
    record_type = records.schema["record"].dataType
    record = col("record")
    if not isinstance(record_type, VariantType):
        record = (
            try_parse_json(record)
            if isinstance(record_type, StringType)
            else to_variant_object(record)
        )
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    parsed = records.select("conv_id", "position", record.alias("record"))

    def select_by_layout(values: Iterator[Column]) -> Column:
        return coalesce(
            *(
                when(col("fingerprint").isin(hashes), value)
                for hashes, value in zip(fingerprints, values)
            )
        )

    turns = (
        concat(*(turn.read(col("record")) for turn in layout.turns))
        for layout in layouts
    )
    return (
        parsed.withColumn(
            "fingerprint", _schema_fingerprint(col("record"), known_paths)
        )
        .withColumns(
            {
                "layout": select_by_layout(lit(layout.name) for layout in layouts),
                "turns": select_by_layout(turns),
            }
        )
        .drop("record")
    )


def _schema_fingerprint(record: Column, known_paths: list[str]) -> Column:
    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = map_entries(
            _get_variant_field(parent.value, "", "map<string, variant>")
        )
        elements = _get_variant_field(parent.value, "", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            transform(
                elements,
                lambda element: make_node(concat(parent.path, lit("[]")), element),
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    # Traverse one level deeper than the layouts to detect fields that hold an object where a string is expected.
    for _ in range(max(len(re.findall(r"\.|\[]", path)) for path in known_paths) + 2):
        nodes = flatten(transform(nodes, expand_node))
    return sha2(concat_ws("\n", array_intersect(lit(known_paths), nodes.path)), 256)


def _get_variant_field(value: Column, path: str, target_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", target_type)


def _extract_strings(value: Column, path: str) -> Column:
    """Return the strings at `path` as a non-null array."""
    head, is_array, rest = path.partition("[]")
    elements = _get_variant_field(value, head, "array<variant>")
    if not is_array:
        return array(when(elements.isNull(), _get_variant_field(value, head, "string")))
    nested = transform(
        elements, lambda element: _extract_strings(element, rest.removeprefix("."))
    )
    return coalesce(flatten(nested), array())
