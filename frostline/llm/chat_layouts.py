"""Normalize JSON records in various prompt, instruction and message layouts to turns, using only SQL functions.

A record's *fingerprint* is the hash of its nested field paths, such as ``messages[].role``. Each distinct fingerprint
is matched once against the declared layouts, and the matching layout is applied to all records with that fingerprint.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.expressions import let, lookup, unique_column_name
from frostline.sources.storage import materialize

# Maximum nesting depth of objects and arrays to traverse when collecting field paths.
MAX_PATH_DEPTH = 6


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is the values at ``paths`` separated by blank lines.

    An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_extract_text(record, path), F.lit("")) for path in self.paths),
        )
        turns = F.array(_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of ``array`` to a turn.

    ``role`` and ``texts`` are paths relative to the element. The first non-null text is used.
    """

    array: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            text = F.coalesce(*(_extract_text(message, path) for path in self.texts))
            return _turn(F.coalesce(lookup(self.roles, role), role), text)

        return F.coalesce(
            F.transform(_extract_array(record, f"$.{self.array}"), to_turn), F.array()
        )


@dataclass(frozen=True)
class Layout:
    """Defines how to extract turns from records that contain all ``required`` paths."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Turn | Messages, ...]


def build_prompt_response_layout(
    name: str, prompt: str, response: str, *context: str
) -> Layout:
    """Build a prompt/response layout, with an optional ``system`` field and context appended to the prompt."""
    return Layout(
        name,
        (prompt, response),
        (
            _SYSTEM_TURN,
            Turn("user", (prompt, *context)),
            Turn("assistant", (response,)),
        ),
    )


_SYSTEM_TURN = Turn(
    "system",
    ("system", "system_prompt", "system_instruction.parts[].text"),
    optional=True,
)

# Field and role names of common public layouts. The first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, Messages("messages", "role", ("content[].text", "content"))),
    ),
    Layout(
        "from_value",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "contents",
        ("contents[].role", "contents[].parts"),
        (
            _SYSTEM_TURN,
            Messages("contents", "role", ("parts[].text",), {"model": "assistant"}),
        ),
    ),
    build_prompt_response_layout(
        "instruction_output", "instruction", "output", "input"
    ),
    build_prompt_response_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    build_prompt_response_layout("prompt_completion", "prompt", "completion"),
    build_prompt_response_layout("prompt_response", "prompt", "response"),
    build_prompt_response_layout("question_answer", "question", "answer", "context"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role and text structs).

    Null, malformed and unmatched records are kept with a null layout and null turns. A null or missing role or text
    becomes an empty string, text is never truncated, and fields not in the layout are ignored. If several layouts
    match, the first is used. Duplicate rows are kept, and empty input yields no rows. Other columns pass through, but
    existing columns with the output names are replaced.
    """
    # Materialize so Spark broadcasts this only if it is small: dynamic JSON keys give each record its own schema.
    layout_lookup = materialize(
        profile_schemas(records, layouts)
        .where("layout IS NOT NULL")
        .select("fingerprint", "layout")
    )
    temp_column = unique_column_name(records, "parsed")
    parsed = F.col(temp_column)
    mappings = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.turns(parsed) for part in layout.parts)),
        )
        for layout in layouts
    ]
    return (
        records.drop("layout")
        .withColumn(temp_column, _parse_record())
        .withColumn("fingerprint", F.xxhash64(field_paths(parsed)))
        .join(layout_lookup, "fingerprint", "left")
        .withColumn("turns", F.coalesce(*mappings))
        .drop(temp_column)
    )


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``fingerprint``, ``paths``, ``n_records`` and ``layout`` (null if unmatched) for each distinct schema."""
    layout_matches = [
        F.when(
            F.size(F.array_except(F.lit(list(layout.required)), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    ]
    return (
        records.groupBy(field_paths(_parse_record()).alias("paths"))
        .agg(F.count("*").alias("n_records"))
        .select(
            F.xxhash64("paths").alias("fingerprint"),
            "paths",
            "n_records",
            F.coalesce(*layout_matches).alias("layout"),
        )
    )


def field_paths(record: Column) -> Column:
    """Return the sorted paths of all fields in a variant, independent of field order, types and values."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                _extract_array(value, "$"),
                lambda element: make_node(F.concat_ws("", path, F.lit("[]")), element),
            ),
            F.array(),
        )

    def collect_paths(parents: Column, depth: int) -> Column:
        children = F.flatten(F.transform(parents, get_children))
        if depth == 1:
            return children["path"]
        return let(
            children,
            lambda nodes: F.concat(nodes["path"], collect_paths(nodes, depth - 1)),
        )

    return F.array_sort(
        F.array_distinct(
            collect_paths(
                F.array(make_node(F.lit(None).cast("string"), record)), MAX_PATH_DEPTH
            )
        )
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate one row per turn (``conv_id``, ``turn``, ``role``, ``text``) into ``conv_id`` and ``turns``.

    Null turn numbers sort last, and ties are broken by role and text. A null role or text becomes an empty string,
    duplicate rows become duplicate turns, and rows with a null id form one conversation. Other columns are ignored.
    Each conversation is one training example and becomes one row, so like any text it must fit in a task's memory.
    """
    sortable_turn = F.struct(
        F.isnull("turn"), "turn", _turn(F.col("role"), F.col("text")).alias("content")
    )
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["content"].alias("turns")
    )


def _parse_record() -> Column:
    """Parse ``record`` as a variant, returning null for invalid JSON.

    ``try_parse_json`` is avoided because it also returns null for a string of 20 million characters.
    """
    return F.from_json(
        "record",
        "variant",
        {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"},
    )


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _extract_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating across array elements."""
    array_path, is_array, subpath = path.partition("[].")
    if not is_array:
        return F.try_variant_get(value, f"$.{path}", "string")
    return F.array_join(
        F.transform(
            _extract_array(value, f"$.{array_path}"),
            lambda element: _extract_text(element, subpath),
        ),
        "",
    )
