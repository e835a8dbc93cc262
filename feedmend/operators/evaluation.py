"""Helpers to avoid repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, inline, struct, transform


def transform_non_null(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return the array ``[func(value)]``, or an empty array if ``value`` is null. ``value`` is evaluated only once."""
    return transform(array_compact(array(value)), func)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that each is evaluated only once per row.

    With a plain projection, Spark would inline the expression into every filter on it and into the loop of a later
    ``explode``.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
