"""Render turns as a single training text with a loss mask, and parse it back, using only SQL functions."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.expressions import let, running, substrings, unique_column_name

ESCAPE = "\\"

# Control tokens of this form cannot overlap or appear across the boundary between escaped text and a delimiter.
_CONTROL_TOKEN_PATTERN = re.compile(r"<[^<>\\\n]+>")
_MAX_CONTROL_TOKENS = 8


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    Escaping prevents turn injection. In roles and texts, the backslash, both delimiters and the ``reserved`` tokens
    are each replaced by a backslash and a digit, as is a newline in a role.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        tokens = self._text_escapes[1:]
        if len(set(tokens)) < len(tokens) or not all(
            map(_CONTROL_TOKEN_PATTERN.fullmatch, tokens)
        ):
            raise ValueError("control strings must differ and look like <name>")
        if len(tokens) > _MAX_CONTROL_TOKENS:
            raise ValueError(
                f"a template has at most {_MAX_CONTROL_TOKENS} control strings"
            )

    def render(self, conversations: DataFrame) -> DataFrame:
        """Render ``turns`` as ``formatted`` and add ``loss_mask``, the code point spans of the trained roles' texts.

        Null turns yield nulls, and an empty array yields an empty text and mask. A null role or text is treated as
        empty, and text is never truncated. Duplicate rows are kept, and empty input yields no rows. Other columns
        pass through, but existing columns with the output names are replaced.
        """

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start),
                _escape(turn["role"], self._role_escapes),
                F.lit("\n"),
            )
            body = _escape(turn["text"], self._text_escapes)
            is_trained_role = turn["role"].isin(*self.trained_roles)
            rendered = F.concat(header, body, F.lit(self._tail))
            return F.struct(
                rendered.alias("whole"),
                F.length(header).alias("head"),
                is_trained_role.alias("trained"),
            )

        def get_loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["whole"]) + turn["head"]
            return F.when(
                turn["trained"],
                F.struct(start.alias("start"), (end - len(self._tail)).alias("end")),
            )

        def build_loss_mask(parts: Column) -> Column:
            end_offsets = running(
                F.transform(parts["whole"], lambda text: F.length(text)), operator.add
            )
            return F.array_compact(F.zip_with(parts, end_offsets, get_loss_span))

        temp_column = unique_column_name(conversations, "parts")
        parts = F.col(temp_column)
        return (
            conversations.withColumn(temp_column, F.transform("turns", render_turn))
            .withColumns(
                {
                    "formatted": F.array_join(parts["whole"], ""),
                    "loss_mask": build_loss_mask(parts),
                }
            )
            .drop(temp_column)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted text back into its turns."""

        def parse_turn(segment: Column) -> Column:
            role_and_text = F.split(
                F.substr(segment, F.lit(len(self.turn_start) + 1)), "\n", 2
            )
            return let(
                role_and_text,
                lambda fields: F.struct(
                    _unescape(fields[0], self._role_escapes).alias("role"),
                    _unescape(fields[1], self._text_escapes).alias("text"),
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self._tail}\E"), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of all loss mask spans, concatenated in order."""
        return _unescape(
            F.array_join(substrings(formatted, loss_mask), ""), self._text_escapes
        )

    @property
    def _tail(self) -> str:
        return f"{self.turn_end}\n"

    @property
    def _text_escapes(self) -> tuple[str, ...]:
        return ESCAPE, self.turn_start, self.turn_end, *self.reserved

    @property
    def _role_escapes(self) -> tuple[str, ...]:
        return *self._text_escapes, "\n"


def _escape(text: Column, tokens: tuple[str, ...]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for digit, token in enumerate(tokens):
        text = F.replace(text, F.lit(token), F.lit(f"{ESCAPE}{digit}"))
    return text


def _unescape(text: Column, tokens: tuple[str, ...]) -> Column:
    """Reverse ``_escape``. The backslash is restored last, so until then every backslash starts an escape sequence."""
    for digit, token in reversed(list(enumerate(tokens))):
        text = F.replace(text, F.lit(f"{ESCAPE}{digit}"), F.lit(token))
    return text
