"""Base class and shared helpers for file layouts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    substr,
    when,
)

from feedmend.operators.evaluation import evaluate_once
from feedmend.sources.xml_documents import BYTE_ORDER_MARK

POSITION = ("file_path", "line_no")
BLANK = "blank"
MALFORMED = "malformed"
SHORT = "short"
LINE = "line"


class Layout(ABC):
    """Parses numbered lines ``(file_path, line_no, line)`` into records of string fields. Empty values become null.

    Lines are parsed independently, so a file of any size is parallelized across as many tasks as it has blocks.
    """

    fields: Sequence[str]

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read raw files as ``(uri, block, position, line)``. Block and position define the order within a file."""
        return spark.read.text(list(paths)).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )

    def split(self, files: DataFrame) -> DataFrame:
        """Explode each file's ``content`` into one row per line, with ``kind``, zero-based ``position`` and ``line``.

        Lines end with CRLF, LF or CR. A trailing line terminator does not produce an extra empty line.
        """
        split_files = evaluate_once(
            strip_byte_order_mark(files), pieces=F.split("content", r"\r\n?|\n")
        )
        lines = expr(
            "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))"
        )
        columns = files.drop("content").columns
        return split_files.select(
            *columns,
            lit(LINE).alias("kind"),
            posexplode(lines).alias("position", "line")
        )

    def with_file_context(self, lines: DataFrame) -> DataFrame:
        """Add the file-level metadata that ``parse`` needs. Call this before shuffling the lines."""
        return lines

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Return one row per line, the input to ``records`` and ``faults``. Persist it to avoid parsing twice."""

    def records(self, parsed: DataFrame) -> DataFrame:
        return parsed.filter("is_record").selectExpr(*POSITION, *self.fields)

    def faults(self, parsed: DataFrame) -> DataFrame:
        """Return ``(file_path, line_no, reason, line)`` for the lines that do not conform to the layout."""
        return parsed.filter("fault IS NOT NULL").select(*POSITION, "fault.*")


def strip_byte_order_mark(files: DataFrame) -> DataFrame:
    """Strip one leading BOM (U+FEFF) from ``content`` and drop files left empty. Invalid UTF-8 becomes U+FFFD."""
    content = make_valid_utf8("content")
    stripped = when(
        col("content").startswith(BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return files.filter(~col("content").isin("", BYTE_ORDER_MARK)).withColumn(
        "content", stripped
    )


def fault_column(is_invalid: Column, reason: str) -> Column:
    """Build the ``fault`` struct ``(reason, line)``, null for valid lines. 'blank' takes precedence over ``reason``."""
    fault_reason = when(col("line").rlike(r"\A[ \t]*+\z"), BLANK).when(
        is_invalid, reason
    )
    return when(
        fault_reason.isNotNull(), struct(fault_reason.alias("reason"), "line")
    ).alias("fault")
