"""Answers of the exchange-rate service: ``{"base": "USD", "rates": {"2018-01-02": {"CAD": 1.61}}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    explode_outer,
    expr,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)

from feedmend.functions.dates import parse_date
from feedmend.operators.evaluation import evaluate_once

RATE_TYPE = "decimal(20, 10)"
HTTP_OK = 200
FAILED, UNREADABLE = "failed", "unreadable"

# When parsing JSON values as strings, Spark reformats numbers and coerces all other types too. Numeric object values
# are therefore quoted first and prefixed with a sentinel, a Unicode noncharacter reserved for internal use.
_NUMBER_MARK = "\ufdd0"
_UP_TO_A_NUMBER = r'(?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?[0-9]))*+:\s*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
BODY_SCHEMA = "struct<base: variant, rates: map<string, map<string, string>>>"

# Spark stops parsing at the end of the first JSON value. To detect trailing content, the body is wrapped in an
# envelope whose last field is only reached if nothing follows the body.
_ENVELOPE = '{"bodies": [%s], "sealed": true}'
_ENVELOPE_SCHEMA = (
    f"bodies array<{BODY_SCHEMA}>, sealed boolean, _corrupt_record string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def parse_responses(responses: DataFrame, allow_null_days: bool = True) -> DataFrame:
    """Parse each body into ``base`` and ``rates``, and add ``problem``: 'failed', 'unreadable', or null if usable.

    A body is unreadable unless it is entirely valid JSON with a string base and numeric or null rates. The raw
    ``body`` is retained only for unusable responses.
    """
    is_failed = col("status_code") != HTTP_OK
    marked_body = regexp_replace(
        "body", rf"\G({_UP_TO_A_NUMBER})({_NUMBER})", f'$1"{_NUMBER_MARK}$2"'
    )
    envelope_json = when(~is_failed, format_string(_ENVELOPE, marked_body))
    parsed = evaluate_once(
        responses,
        envelope=from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    base, rates = (get("envelope.bodies", 0)[field] for field in ("base", "rates"))

    def has_invalid_type(quotes: Column) -> Column:
        has_non_numeric_rate = exists(
            map_values(quotes), lambda rate: ~rate.startswith(_NUMBER_MARK)
        )
        return (
            has_non_numeric_rate
            if allow_null_days
            else has_non_numeric_rate | quotes.isNull()
        )

    is_valid_json = expr(
        "envelope.sealed AND envelope._corrupt_record IS NULL AND size(envelope.bodies) = 1"
    )
    has_string_base = (schema_of_variant(base) == "STRING") & ~base.cast(
        "string"
    ).startswith(_NUMBER_MARK)
    matches_schema = (
        has_string_base
        & rates.isNotNull()
        & ~exists(map_values(rates), has_invalid_type).eqNullSafe(True)
    )
    problem = (
        when(is_failed, FAILED)
        .when(is_valid_json & matches_schema, None)
        .otherwise(UNREADABLE)
    )
    is_usable = isnull("problem")
    columns = {
        "base": when(is_usable, base.cast("string")),
        "rates": when(is_usable, rates),
        "body": when(~is_usable, col("body")),
    }
    return evaluate_once(parsed, problem=problem).withColumns(columns).drop("envelope")


def rate_entries(parsed: DataFrame) -> DataFrame:
    """Explode each usable response into one row per ``day_key`` and ``symbol``. Unusable responses keep a single row.

    Each entry has a ``rate_date``, the original ``rate_text``, and a ``rate`` rounded half up. If an entry cannot be
    loaded, its ``problem`` is 'bad_day', 'no_rate' or 'too_large'. Other entries are unaffected.
    """
    days = parsed.select(
        "*", explode_outer(_deduplicate_map_keys("rates")).alias("day_key", "quotes")
    ).drop("rates")
    with_date = evaluate_once(days, rate_date=parse_date("day_key", "yyyy-MM-dd"))
    entries = with_date.select(
        "*", explode_outer(_deduplicate_map_keys("quotes")).alias("symbol", "marked")
    ).drop("quotes")
    filtered = entries.filter("symbol IS NOT NULL OR problem IS NOT NULL")
    with_rate = filtered.withColumn("rate_text", expr("substr(marked, 2)")).withColumn(
        "rate", _round_rate("rate_text")
    )
    null_checks = {"rate_date": "bad_day", "rate_text": "no_rate", "rate": "too_large"}
    problems = (when(isnull(column), reason) for column, reason in null_checks.items())
    return with_rate.withColumn("problem", coalesce("problem", *problems)).drop(
        "marked"
    )


def unusable_responses(entries: DataFrame) -> DataFrame:
    unusable = entries.filter(col("problem").isin(FAILED, UNREADABLE))
    return unusable.select(
        "response_id", "fetched_at", "status_code", "body", "problem"
    )


def _round_rate(column: str) -> Column:
    """Cast to ``RATE_TYPE``, or null on overflow. Handle extreme exponents first, as the cast would expand them."""
    magnitude = F.abs(col(column).cast("double"))
    return when(magnitude < 1e-11, lit(0).cast(RATE_TYPE)).when(
        magnitude < 1e11, col(column).try_cast(RATE_TYPE)
    )


def _deduplicate_map_keys(map_col: str) -> Column:
    """Keep the first value for each key. Spark preserves duplicate keys when it parses a JSON object into a map."""
    distinct_keys = array_distinct(map_keys(map_col))
    deduplicated = map_from_arrays(
        distinct_keys, transform(distinct_keys, lambda key: col(map_col)[key])
    )
    return when(size(distinct_keys) < size(map_col), deduplicated).otherwise(
        col(map_col)
    )
