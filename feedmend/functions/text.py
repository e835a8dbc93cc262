"""Text cleaning and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    right,
    split,
    startswith,
    substr,
    substring,
    trim,
    upper,
    when,
    xxhash64,
)

# All Unicode whitespace characters; the ideographic space has the highest code point.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. The inner trim is a fast path for plain space padding."""
    return btrim(trim(text), lit(WHITE_SPACE))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalises every word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def strip_prefix(text: Column | str, prefix: Column) -> Column:
    """Remove ``prefix`` from the text, or return null if the text does not start with it."""
    return when(startswith(text, prefix), substr(text, length(prefix) + 1))


def safe_folder_name(text: Column | str) -> Column:
    """Build a filesystem-safe name from a sanitised suffix of the text and a hash of the full text."""
    slug = right(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit(80))
    return concat_ws("-", slug, F.hex(xxhash64(text)))


def extract_tokens(*texts: Column | str) -> Column:
    """Return the texts' distinct lowercase tokens. A token is a maximal run of ASCII letters, digits and hyphens."""
    cleaned_text = regexp_replace(concat_ws(" ", *texts), "[^A-Za-z0-9-]+", " ")
    return array_remove(array_distinct(split(lower(cleaned_text), " ")), "")
