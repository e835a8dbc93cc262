"""Parser for fixed-width text files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, substring

from feedmend.functions.text import empty_as_null, strip
from feedmend.sources.layout import POSITION, SHORT, Layout, fault_column


class FixedWidth(Layout):
    """Layout with fields at zero-based, inclusive character offsets ``(start, end)``.

    Every line yields a record, even if truncated. A line that ends before the last field starts is also a fault.
    """

    def __init__(self, positions: Mapping[str, tuple[int, int]]):
        self.positions = dict(positions)
        self.fields = tuple(positions)

    def parse(self, lines: DataFrame) -> DataFrame:
        values = [
            empty_as_null(strip(substring("line", start + 1, end - start + 1))).alias(
                field
            )
            for field, (start, end) in self.positions.items()
        ]
        too_short = length("line") <= max(start for start, _ in self.positions.values())
        return lines.select(
            *POSITION,
            lit(True).alias("is_record"),
            fault_column(too_short, SHORT),
            *values
        )
