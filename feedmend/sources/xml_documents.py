"""Streaming, event-based parsing of whole XML documents with arbitrary formatting.

Spark's XML reader cannot check that a whole document is well-formed, return an element's source text, or find a field
at any depth. This step therefore runs Python's parser inside Spark tasks. It builds no DOM tree: besides the document
text, a task holds only the currently open records and one output batch in memory.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmend.workers import ship_library

BYTE_ORDER_MARK = "\ufeff"

# Record type -> field name -> path segments.
Kinds = Mapping[str, Mapping[str, Sequence[str]]]

_SLICE_BYTES = 1 << 16
_BATCH_ROWS = 2048
_BATCH_CHARS = 1 << 20
_TAG = re.compile(rb"""<(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")


@dataclass(slots=True)
class Element:
    """A record or a direct child of the root. The root has depth 0, and names exclude the namespace prefix."""

    name: str
    depth: int
    # Byte offsets reported by the parser for the start and end tags.
    opening: int
    closing: int = 0
    # Records are numbered per type, from 1 in document order. Fields without a value are omitted.
    record_no: int | None = None
    fields: dict[str, str] | None = None

    def source(self, data: memoryview) -> str:
        """Return the element's source text verbatim."""
        tag = _TAG.match(data, self.opening)
        end = (
            tag.end()
            if tag[0].endswith(b"/>")
            else _TAG.match(data, self.closing).end()
        )
        return str(data[self.opening : end], "utf-8")


def is_valid_document(data: memoryview) -> bool:
    """Return whether the XML is well-formed and has no DOCTYPE, which could allow unbounded entity expansion."""

    def reject_doctype(*_) -> None:
        raise expat.ExpatError("DOCTYPE")

    parser = expat.ParserCreate("utf-8")
    parser.StartDoctypeDeclHandler = reject_doctype
    try:
        for _ in _parse_in_slices(parser, data):
            pass
    except expat.ExpatError:
        return False
    return data[:3] != BYTE_ORDER_MARK.encode()


def read_elements(data: memoryview, kinds: Kinds) -> Iterator[Element]:
    """Yield records at any depth and all other direct children of the root, as their end tags are parsed.

    Each segment of a field path matches the first descendant with that name. A field has no value if it is missing,
    empty or contains child elements.
    """
    reader = _ElementReader(kinds)
    for _ in _parse_in_slices(reader.parser, data):
        yield from reader.closed
        reader.closed.clear()


def map_documents(
    files_df: DataFrame, parse_rows: Callable[[memoryview], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``parse_rows`` over the ``content`` column, which must not be null, preserving the other columns."""
    ship_library(files_df.sparkSession)
    parsed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("content")
            for source_indices, rows in bounded_batches(batch["content"], parse_rows):
                parts = passthrough.take(source_indices), pa.RecordBatch.from_pylist(
                    rows, arrow_schema
                )
                yield pa.record_batch(
                    {name: part[name] for part in parts for name in part.column_names}
                )

    return files_df.mapInArrow(
        parse_batches,
        StructType([*files_df.drop("content").schema, *parsed_schema]).toNullable(),
    )


def bounded_batches(
    contents: pa.Array, parse_rows: Callable[[memoryview], Iterator[dict]]
) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield size-limited batches as (source document indices, rows). One document may span several batches."""
    source_indices, rows, char_count = [], [], 0
    for source_index, content in enumerate(contents):
        for row in parse_rows(memoryview(content.as_buffer() or b"").cast("B")):
            source_indices.append(source_index)
            rows.append(row)
            char_count += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if len(rows) == _BATCH_ROWS or char_count >= _BATCH_CHARS:
                yield source_indices, rows
                source_indices, rows, char_count = [], [], 0
    if rows:
        yield source_indices, rows


def _parse_in_slices(parser: expat.XMLParserType, data: memoryview) -> Iterator[None]:
    for start in range(0, len(data) + 1, _SLICE_BYTES):
        parser.Parse(
            data[start : start + _SLICE_BYTES], start + _SLICE_BYTES > len(data)
        )
        yield


class _ElementReader:
    """Extracts the fields of all open records in a single pass.

    A *search* tracks one field of one record and is keyed by its next path segment. It advances at the next element
    with that name, and is dropped if its enclosing element closes first.
    """

    def __init__(self, kinds: Kinds):
        self.parser = expat.ParserCreate("utf-8")
        self.parser.StartElementHandler, self.parser.EndElementHandler = (
            self._start,
            self._end,
        )
        self.parser.CharacterDataHandler, self.parser.buffer_text = self._add_text, True
        self.closed: list[Element] = []
        self._kinds, self._counts = kinds, Counter()
        self._searches: dict[str, list[tuple]] = defaultdict(list)
        # Stack of open elements: the ``Element`` to emit, if any, and the tag names being searched for inside it.
        self._open: list[tuple[Element | None, list[str]]] = []
        # The fields to populate if the innermost element turns out to be a leaf, and its buffered text.
        self._filling, self._text = [], []

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        name, depth = name.rpartition(":")[2], len(self._open)
        element, matched_searches, pending_tags = None, self._searches.pop(name, []), []
        if depth == 1 or name in self._kinds:
            element = Element(name, depth, self.parser.CurrentByteIndex)
        if name in self._kinds:
            self._counts[name] += 1
            element.record_no, element.fields = self._counts[name], {}
            matched_searches += [
                (depth, element.fields, field, path)
                for field, path in self._kinds[name].items()
            ]
        self._filling, self._text = [], []
        for _, fields, field, path in matched_searches:
            if not path:
                self._filling.append((fields, field))
            elif not path[0].startswith("@"):
                self._searches[path[0]].append((depth, fields, field, path[1:]))
                pending_tags.append(path[0])
            elif value := attributes.get(path[0][1:]):
                fields[field] = value
        self._open.append((element, pending_tags))

    def _add_text(self, chunk: str) -> None:
        if self._filling:
            self._text.append(chunk)

    def _end(self, _: str) -> None:
        for fields, field in self._filling if self._text else ():
            fields[field] = "".join(self._text)
        self._filling = []
        element, pending_tags = self._open.pop()
        for name in pending_tags:
            pending_searches = self._searches.get(name)
            if pending_searches and pending_searches[-1][0] == len(self._open):
                pending_searches.pop()
        if element:
            element.closing = self.parser.CurrentByteIndex
            self.closed.append(element)
