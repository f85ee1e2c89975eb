"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_CHARS = 2048


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum or max, over an array of non-negative integers.

    Doubling the stride at each step takes O(n log n), compared with O(n^2) for appending to an array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given its ``start`` and exclusive ``end`` offsets in code points.

    Spark locates a code point by scanning from the start of the string, so the text is split into blocks once and
    each span scans only the blocks it overlaps.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            (span[boundary] / _BLOCK_CHARS).cast("int") for boundary in ("start", "end")
        )
        enclosing_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substring(
            enclosing_text,
            span["start"] % _BLOCK_CHARS + 1,
            span["end"] - span["start"],
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        blocks,
        lambda bound_blocks: F.transform(
            spans, lambda span: extract_span(bound_blocks, span)
        ),
    )
