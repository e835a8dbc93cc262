"""Strict CSV parsing: a field is either fully double-quoted, with embedded quotes doubled, or contains no quotes.

Spark's reader tolerates malformed quoting and could shift a status into the wrong column, so every line is validated
against this rule first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    length,
    lit,
    min_by,
    nullifzero,
    regexp_extract_all,
    replace,
    substring,
    transform,
    try_element_at,
    when,
)

from feedmend.functions.text import empty_as_null
from feedmend.operators.evaluation import evaluate_once
from feedmend.operators.skew import lookup
from feedmend.sources.layout import MALFORMED, POSITION, Layout, fault_column
from feedmend.storage.scratch import Scratch, persist_result

# The atomic group and possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?>(?:"[^"]*")++|[^",]*)'
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class PositionalCsv(Layout):
    """CSV without a header: every line has exactly the given fields, in order."""

    def __init__(self, fields: Sequence[str]):
        self.fields = tuple(fields)
        self.schema = ", ".join(f"{field} string" for field in fields)

    def parse(self, lines: DataFrame) -> DataFrame:
        is_valid = col("line").rlike(
            rf"\A{_FIELD}(?:,{_FIELD}){{{len(self.fields) - 1}}}+\z"
        )
        validated = evaluate_once(lines, is_record=is_valid)
        parsed = evaluate_once(
            validated,
            record=from_csv(expr("if(is_record, line, null)"), self.schema, _QUOTING),
        )
        return parsed.select(
            *POSITION,
            "is_record",
            fault_column(~col("is_record"), MALFORMED),
            "record.*",
        )


class HeaderedCsv(Layout):
    """CSV with a header line. Column order and count may differ between files.

    ``headings`` maps each output field to its header name. A missing column yields null, and a duplicate name resolves
    to its first occurrence. Repeated header lines are neither records nor faults.
    """

    def __init__(self, headings: Mapping[str, str]):
        self.headings = dict(headings)
        self.fields = tuple(headings)

    def with_file_context(self, lines: DataFrame) -> DataFrame:
        """Join each line to its file's header, materializing the headers so Spark sees they can be broadcast."""
        if "header" in lines.columns:
            return lines
        with Scratch(lines.sparkSession) as scratch:
            min_line_numbers = lines.groupBy("file_path").agg(
                F.min("line_no").alias("line_no")
            )
            header_keys, metrics = scratch.keep_and_measure(
                min_line_numbers, latest=coalesce(F.max("line_no"), lit(0))
            )
            # This filter is pushed down to the scan, which can then skip nearly all of the data.
            candidates = lines.filter(col("line_no") <= metrics["latest"])
            headers = persist_result(
                self._headers(candidates.join(header_keys, list(POSITION), "left_semi"))
            )
        return lookup(lines, headers, ["file_path"], "inner")

    def parse(self, lines: DataFrame) -> DataFrame:
        rows = evaluate_once(self.with_file_context(lines), cells=_split_fields("line"))
        is_valid = expr("coalesce(array_size(cells) = width, false)")
        values = [
            _unquote(try_element_at("cells", f"{field}_at")).alias(field)
            for field in self.fields
        ]
        is_record = is_valid & expr("line != header")
        return rows.select(
            *POSITION,
            is_record.alias("is_record"),
            fault_column(~is_valid, MALFORMED),
            *values,
        )

    def _headers(self, lines: DataFrame) -> DataFrame:
        """Return each file's header line, column count and the position of each output field."""
        headers = lines.groupBy("file_path").agg(
            min_by("line", "line_no").alias("header")
        )
        parsed_headers = headers.withColumn(
            "names", transform(_split_fields("header"), _unquote)
        )
        positions = [
            nullifzero(array_position("names", heading).cast("int")).alias(
                f"{field}_at"
            )
            for field, heading in self.headings.items()
        ]
        return parsed_headers.select(
            "file_path", "header", array_size("names").alias("width"), *positions
        )


def _split_fields(line_col: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    is_valid = col(line_col).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(
        is_valid, regexp_extract_all(concat(line_col, lit(",")), lit(f"({_FIELD}),"), 1)
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return empty_as_null(when(cell.startswith('"'), unquoted).otherwise(cell))
