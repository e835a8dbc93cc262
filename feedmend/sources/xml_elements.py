"""Parsing of XML files stored with one child element of the root per line."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_xml,
    isnotnull,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedmend.operators.evaluation import evaluate_once
from feedmend.sources.layout import (
    MALFORMED,
    POSITION,
    Layout,
    fault_column,
    strip_byte_order_mark,
)
from feedmend.sources.xml_documents import (
    is_valid_document,
    map_documents,
    read_elements,
)

ELEMENT, UNREADABLE = "element", "unreadable"

CORRUPT_RECORD_COLUMN = "_corrupt_record"
READ_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_NAME = r"[\p{L}_:][\p{L}\p{M}\p{N}_:.-]*+"
_VALUE = r"""\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+')"""
_ATTRIBUTES = rf"(?:\s++[^\s=<>/]++{_VALUE})*+\s*+"
_SPACE_OR_COMMENTS = r"(?:\s++|<!--(?:[^-]++|-(?!-))*+-->|<\?.*?\?>)*+"
_OPENING = rf"(?s)\A{_SPACE_OR_COMMENTS}<({_NAME})"
_ONE_ELEMENT = rf"{_OPENING}({_ATTRIBUTES})(?:/>|>(.*)</\1\s*+>){_SPACE_OR_COMMENTS}\z"
_NEVER_MATCH = "(?!)"
_SENTINEL_TAG = "feedmend.line"
# Sentinel for fields that contain child elements. Unicode reserves this noncharacter for internal use.
_NO_TEXT_MARK = "\ufdd0"
_TEXT_UP_TO_A_CHILD = r"(?s:[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>)*+<[^/]"


class XmlElements(Layout):
    """Flattens XML elements of several record types into columns.

    ``kinds`` maps an element name to its fields, and each field to a path such as ``Person/LastName`` or ``@id``.
    Each path segment matches the first child with that name; repeated elements named in ``merged`` are treated as one
    element with their children combined. With ``any_depth``, each segment matches the first descendant instead.
    A field that contains child elements is null.
    """

    def __init__(
        self,
        kinds: Mapping[str, Mapping[str, str]],
        merged: Iterable[str] = (),
        any_depth: bool = False,
    ):
        self.kinds = {
            kind: {name: path.split("/") for name, path in paths.items()}
            for kind, paths in kinds.items()
        }
        self.fields = tuple(next(iter(kinds.values())))
        self._merged = frozenset(merged)
        self._any_depth = any_depth
        self._paths = {
            field: path
            for fields in self.kinds.values()
            for field, path in fields.items()
        }
        self.record_columns = ("element", "record_no", *self._paths)

    def schema(self, *kinds: str) -> StructType:
        """Return the nested schema for the given record types, with all values typed as strings."""
        paths = [path for kind in kinds for path in self.kinds[kind].values()]
        return _build_nested_schema(paths).add(CORRUPT_RECORD_COLUMN, StringType())

    def split(self, files_df: DataFrame, with_lines: bool = True) -> DataFrame:
        """Split each file's ``content`` into lines and records in a single pass.

        Each child of the root becomes an ``ELEMENT`` line holding its source text. Records and their fields are
        matched at any depth: ``element`` is the record type, and ``record_no`` numbers records per type, from 1 in
        document order. An output row is a line, a record or both. An invalid document yields one ``UNREADABLE`` line.
        """
        kinds = self.kinds

        def split_document(data: memoryview) -> Iterator[dict]:
            if not is_valid_document(data):
                yield {
                    "kind": UNREADABLE,
                    "position": 0,
                    "line": str(data, "utf-8") if with_lines else None,
                }
                return
            positions = count()
            for elem in read_elements(data, kinds):
                row = (
                    {"element": elem.name, "record_no": elem.record_no, **elem.fields}
                    if elem.record_no
                    else {}
                )
                if with_lines and elem.depth == 1:
                    row |= {
                        "kind": ELEMENT,
                        "position": next(positions),
                        "line": elem.source(data),
                    }
                if row:
                    yield row

        schema = f"kind string, position int, line string, element string, record_no bigint, {self._field_types()}"
        return map_documents(strip_byte_order_mark(files_df), split_document, schema)

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read one line per child of the root. Nested records also get their own lines, positioned after that child."""
        record_types = dict.fromkeys(self.kinds, {})

        def extract_lines(data: memoryview) -> Iterator[dict]:
            if not is_valid_document(data):
                return iter([{"position": 0, "line": str(data, "utf-8")}])
            descendants = (
                elem for elem in read_elements(data, record_types) if elem.depth
            )
            return (
                {"position": elem.opening, "line": elem.source(data)}
                for elem in descendants
            )

        documents_df = spark.read.text(list(paths), wholetext=True)
        files_df = documents_df.selectExpr(
            "_metadata.file_path AS uri", "0 AS block", "value AS content"
        )
        return map_documents(
            strip_byte_order_mark(files_df),
            extract_lines,
            "position bigint, line string",
        )

    def as_parsed(self, records_df: DataFrame) -> DataFrame:
        """Convert records from ``split`` to the output schema of ``parse``, using ``record_no`` as ``line_no``."""
        null_fault = "CAST(NULL AS struct<reason: string, line: string>) AS fault"
        return records_df.selectExpr(
            "file_path",
            "record_no AS line_no",
            "element",
            "true AS is_record",
            null_fault,
            *self._paths,
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        # Extract the element name separately so that filtering on it avoids parsing the other record types.
        tagged_df = lines_df.withColumn("element", regexp_extract("line", _OPENING, 1))
        if self._any_depth:
            df = self._with_deep_fields(tagged_df)
            is_valid = isnotnull("tree")
            columns = ["tree.*"]
        else:
            xml = _rewrite_for_strict_parsing(
                col("line"), self.kinds, self._paths.values()
            )
            df = evaluate_once(
                tagged_df, tree=from_xml(xml, self.schema(*self.kinds), READ_OPTIONS)
            )
            is_valid = F.expr(
                f"tree IS NOT NULL AND tree.{CORRUPT_RECORD_COLUMN} IS NULL"
            )
            columns = [
                _first_text("tree", path, self._merged).alias(field)
                for field, path in self._paths.items()
            ]
        return df.select(
            *POSITION,
            "element",
            is_valid.alias("is_record"),
            fault_column(~is_valid, MALFORMED),
            *columns,
        )

    def records(self, df: DataFrame, kind: str | None = None) -> DataFrame:
        kind = kind or next(iter(self.kinds))
        return df.filter((col("element") == kind) & col("is_record")).selectExpr(
            *POSITION, *self.kinds[kind]
        )

    def _field_types(self) -> str:
        return ", ".join(f"{field} string" for field in self._paths)

    def _with_deep_fields(self, lines_df: DataFrame) -> DataFrame:
        kinds = self.kinds

        def parse_root_fields(data: memoryview) -> Iterator[dict]:
            root_fields = (
                elem.fields for elem in read_elements(data, kinds) if not elem.depth
            )
            yield {"tree": next(root_fields, {}) if is_valid_document(data) else None}

        documents_df = lines_df.withColumn("content", make_valid_utf8("line"))
        return map_documents(
            documents_df, parse_root_fields, f"tree struct<{self._field_types()}>"
        )


def _rewrite_for_strict_parsing(
    line: Column, kinds: Iterable[str], paths: Collection[Sequence[str]]
) -> Column:
    """Rewrite a line so that Spark parses it as strict XML. Return null if it is clearly not a single element.

    Spark stops parsing at the root's end tag, so the outermost tags are renamed to a sentinel that no data uses. The
    root can then only close at the end of the line, making trailing text or a second element an error instead of
    silently dropping it. Spark also matches names case-insensitively, so names that differ from a schema name only in
    case are renamed. Finally, Spark returns markup nested in a field as text, so such fields get ``_NO_TEXT_MARK``.

    Most lines contain only schema names and pass through unchanged.
    """
    segments = {segment for path in paths for segment in path}
    fields = (
        "|".join(sorted({path[-1] for path in paths if not path[-1].startswith("@")}))
        or _NEVER_MATCH
    )
    tags = (
        "|".join(sorted(segment for segment in segments if not segment.startswith("@")))
        or _NEVER_MATCH
    )
    attributes = (
        "|".join(sorted(segment[1:] for segment in segments if segment.startswith("@")))
        or _NEVER_MATCH
    )

    known_attributes = f'(?: (?:{attributes})="[^"<]*")*+'
    field_with_child = f"<(?:{fields}){_ATTRIBUTES}>(?={_TEXT_UP_TO_A_CHILD})"
    leaf_field = f"(?:{fields})>[^<]*+</(?:{fields})>"
    known_tag = f"[^<]*+<(?:{leaf_field}|(?:{fields})/>|/?(?!(?:{fields})[ />])(?:{tags}){known_attributes}/?>)"
    fast_path_pattern = (
        rf"\A<({'|'.join(kinds)}){known_attributes}>(?:{known_tag})*+</\1>\z"
    )

    miscased_tag = rf"</?(?!(?:{tags})[\s/>])(?i:{tags})(?=[\s/>])"
    miscased_attribute = (
        rf"\s(?!(?:{attributes})[\s=])(?i:{attributes})(?={_VALUE}{_ATTRIBUTES}/?>)"
    )
    with_sentinel_root = regexp_replace(
        line, _ONE_ELEMENT, f"<{_SENTINEL_TAG}$2>$3</{_SENTINEL_TAG}>"
    )
    rewritten = regexp_replace(
        with_sentinel_root, f"{miscased_tag}|{miscased_attribute}", "$0.other"
    )
    marked = regexp_replace(rewritten, field_with_child, f"$0{_NO_TEXT_MARK}")
    return when(line.rlike(fast_path_pattern), line).when(
        line.rlike(_ONE_ELEMENT), marked
    )


def _build_nested_schema(paths: Sequence[Sequence[str]]) -> StructType:
    """Build a nested schema from field paths. Child elements are arrays, since any of them may repeat."""
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths):
        subpaths = [path[1:] for path in paths if path[0] == segment and len(path) > 1]
        if segment.startswith("@"):
            fields.append(StructField(f"_{segment[1:]}", StringType()))
        else:
            fields.append(
                StructField(
                    segment,
                    ArrayType(
                        _build_nested_schema(subpaths) if subpaths else StringType()
                    ),
                )
            )
    return StructType(fields)


def _first_text(expr: str, path: Sequence[str], merged: Collection[str]) -> Column:
    for parent, segment in zip([None, *path], path):
        expr = (
            f"{expr}.`_{segment[1:]}`"
            if segment.startswith("@")
            else f"{expr}.`{segment}`"
        )
        if parent in merged:
            expr = f"flatten(array_compact({expr}))"
        if segment not in merged and not segment.startswith("@"):
            expr = f"get({expr}, 0)"
    return F.expr(f"if(contains({expr}, '{_NO_TEXT_MARK}'), null, nullif({expr}, ''))")
