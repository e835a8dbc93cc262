"""Locate and replace text spans with built-in Spark functions, in time linear in the text length.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

# Spark resolves an offset by scanning from the start of the string, so split texts into segments of this length first.
_PIECE_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it for each element of an array."""
    return transform(array(value), body)[0]


def find_matches(
    kind: Column, text: Column, pattern: Column, context_words: int = 0
) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as an array for ``locate_matches``.

    The pattern must not match the empty string. A match's ``context`` contains the rest of the enclosing word and up to
    ``context_words`` more on each side, stopping at adjacent matches. Words are split on any ASCII whitespace.
    """

    def extract_leading_words(gap: Column) -> Column:
        return regexp_extract(gap, rf"\A\S*+(?:\s++\S++){{0,{context_words}}}+", 0)

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            before, after = gaps[index], gaps[index + 1]
            context_parts = reverse(
                extract_leading_words(reverse(before))
            ), extract_leading_words(after)
            return struct(
                kind.alias("kind"),
                index.alias("number"),
                (F.length(before) + F.length(value)).alias("advance"),
                value.alias("value"),
                (concat_ws(" ", *context_parts) if context_words else lit("")).alias(
                    "context"
                ),
            )

        return transform(regexp_extract_all(text, pattern, 0), build_match)

    return when(
        regexp_like(text, pattern), let(split(text, pattern), build_matches)
    ).otherwise(array())


def locate_matches(df: DataFrame, key: str, matches: Column) -> DataFrame:
    """Explode ``find_matches`` output into rows of the key, ``kind``, ``start``, ``end``, ``value`` and ``context``.

    Rows with the same key must have the same text and are deduplicated. Only the matches are shuffled, not the texts.
    """
    exploded = df.select(key, inline(matches)).distinct()
    end = F.sum("advance").over(Window.partitionBy(key, "kind").orderBy("number"))
    return exploded.select(
        key,
        "kind",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        "context",
    )


def replace_spans(text: Column, edits: Column) -> Column:
    """Apply ``(start, end, replacement)`` edits. Edits may overlap, but starts and ends must both be ascending."""

    def apply_edits(segments: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                floor(offset / _PIECE_CHARS).cast("int") for offset in (start, end)
            )
            enclosing_text = array_join(
                F.slice(segments, first + 1, last - first + 1), ""
            )
            position = (start % _PIECE_CHARS + 1).cast("int")
            length = (end - start).cast("int")
            return when(start < end, substr(enclosing_text, position, length))

        def prepend_unedited_text(edit: Column, index: Column) -> Column:
            previous_end = coalesce(get(edits, index - 1)["end"], lit(0))
            return concat_ws(
                "", slice_text(previous_end, edit["start"]), edit["replacement"]
            )

        suffix = substr(text, (element_at(edits, -1)["end"] + 1).cast("int"))
        return concat(array_join(transform(edits, prepend_unedited_text), ""), suffix)

    segments = regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_CHARS}}}+"), 0)
    return when(array_size(edits) > 0, let(segments, apply_edits)).otherwise(text)
