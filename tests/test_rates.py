"""Tests for loading exchange-rate API responses. All bodies are synthetic, and most are deliberately malformed."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

from feedmend.plans import rates, rates_sql
from feedmend.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    read_tables,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

BODY = '{"base": "USD", "rates": {"2018-01-02": {"CAD": 1.00000000005}}}'


def make_responses(bodies):
    return [
        {
            "response_id": i,
            "fetched_at": datetime(2024, 1, 1),
            "status_code": 200,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def test_response_is_loaded_only_if_entire_body_is_valid(spark, given, warehouse):
    invalid_bodies = [
        BODY[:-1],
        BODY + "]",
        BODY + "]}",
        f"{BODY},{BODY}",
        BODY * 2,
        f"[{BODY}]",
        '{"error": 1}',
        "null",
        None,
    ]
    input_dir = given(rate_responses=make_responses([f" {BODY}\n", *invalid_bodies]))

    flattened_df = rates.flatten_rate_history(spark, input_dir, warehouse)
    assert collect_sorted_tuples(flattened_df, "response_id", "rate") == [
        (0, Decimal("1.0000000001"))
    ]
    rejected_df = (
        Warehouse(spark, warehouse)
        .read("unusable_rate_responses")
        .orderBy("response_id")
    )
    assert [row.body for row in rejected_df.collect()] == invalid_bodies


def test_mismatched_json_types_are_not_coerced(spark, given, warehouse):
    rate, base = "1.00000000005", '"USD"'
    mistyped_bodies = [
        BODY.replace(rate, text) for text in ('"1,5"', '"1.5"', "true", "[1]", "{}")
    ]
    mistyped_bodies += [
        BODY.replace(base, text) for text in ("7", "null", '["USD"]')
    ] + [BODY.replace("base", "other")]
    input_dir = given(rate_responses=make_responses(mistyped_bodies))
    assert rates.flatten_rate_history(spark, input_dir, warehouse).isEmpty()
    assert rates.upsert_daily_rates(spark, input_dir, warehouse).isEmpty()
    rejected_df = Warehouse(spark, warehouse).read("unusable_rate_responses")
    assert collect_sorted_tuples(rejected_df, "problem") == [("unreadable",)] * len(
        mistyped_bodies
    )


def test_overflowing_or_null_rate_is_dropped_without_affecting_others(spark, given):
    quotes = (
        '{"XXX": 12345678901.5, "YYY": 1e400, "ZZZ": null, "CAD": 125e-2, "USD": 1}'
    )
    input_dir = given(
        rate_responses=make_responses(
            [f'{{"base": "USD", "rates": {{"2018-01-02": {quotes}, "x": null}}}}']
        )
    )
    for job in (rates.flatten_rate_history, rates.upsert_daily_rates):
        assert collect_sorted_tuples(job(spark, input_dir), "symbol", "rate") == [
            ("CAD", Decimal("1.25")),
            ("USD", 1),
        ]


class RawJsonNumber(str):
    """The original text of a JSON number literal."""


def is_iso_date(text: str) -> bool:
    try:
        return bool(
            re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False


def reference_quarantined_rates(response):
    """Yield the expected quarantine records for a response as ``(base, day, symbol, rate, reason)``."""
    try:
        body = json.loads(
            response["body"], parse_int=RawJsonNumber, parse_float=RawJsonNumber
        )
        entries = [
            (day, *quote)
            for day, quotes in body["rates"].items()
            for quote in quotes.items()
        ]
        matches_schema = type(body["base"]) is str and all(
            isinstance(rate, RawJsonNumber | None) for *_, rate in entries
        )
    except (ValueError, TypeError, KeyError, AttributeError):
        matches_schema = False
    if response["status_code"] != 200 or not matches_schema:
        yield None, None, None, None, (
            "unreadable" if response["status_code"] == 200 else "failed"
        )
        return
    for day, symbol, rate in entries:
        too_large = rate and Decimal(rate).copy_abs() >= Decimal(
            "9999999999.99999999995"
        )
        if reason := (
            "bad_day"
            if not is_iso_date(day)
            else "no_rate" if rate is None else too_large and "too_large"
        ):
            yield body["base"], day, symbol, rate and str(rate), reason


def assert_quarantine_matches_reference(spark, input_dir, warehouse):
    quarantined_df = rates.quarantine_bad_rates(spark, input_dir, warehouse)
    expected = [
        dict(
            zip(quarantined_df.columns, (response["response_id"], *record), strict=True)
        )
        | {"body": None if record[2] else response["body"]}
        for response in read_tables(input_dir)["rate_responses"]
        for record in reference_quarantined_rates(response)
    ]
    assert_same_rows(quarantined_df, expected)
    assert_same_rows(Warehouse(spark, warehouse).read("quarantined_rates"), expected)


def test_invalid_responses_and_entries_are_quarantined(spark, data_dir, warehouse):
    assert_quarantine_matches_reference(spark, data_dir, warehouse)


def test_quarantine_preserves_number_literals_of_any_size(spark, given, warehouse):
    numbers = [
        "1E+10",
        "-1.50e400",
        "9" * 2_000,
        "9999999999.99999999995",
        "9999999999.99999999994" + "9" * 50,
    ]
    numbers += [
        "0e400",
        "1e-999999999",
        "1e999999999",
        "-0",
        "01",
        "1.",
        "+1",
        ".5",
        "1e",
        "- 1",
        "NaN",
        '"1"',
        "1 2",
    ]
    bodies = [BODY.replace("1.00000000005", number) for number in numbers]
    bodies += [
        BODY.replace('{"CAD": 1.00000000005}', quotes)
        for quotes in ("null", "1", "[]", "{}", '""', "{1: 2}")
    ]
    bodies.append(
        r'{"a\": 1": [1, {"b" : 2}], "base": " U\u00e9: 3", "rates": {"x: 4": {"\\": 1.10, "C":	-2e0}}}'
    )
    assert_quarantine_matches_reference(
        spark, given(rate_responses=make_responses(bodies)), warehouse
    )


def test_filtered_out_rates_are_not_materialized(spark, sample_dir, written):
    rates.flatten_rate_history(spark, sample_dir)
    parsed_table, *output_tables = written
    assert parsed_table.rows == sum(table.rows for table in output_tables)


def test_repeated_json_keys_are_deduplicated(spark, given):
    body = '{"base": "USD", "rates": {"2018-01-02": {"CAD": 2, "CAD": 2}, "2018-01-02": {"CAD": 2}}}'
    assert collect_sorted_tuples(
        rates.flatten_rate_history(spark, given(rate_responses=make_responses([body]))),
        "rate",
    ) == [(2,)]


def test_upserting_overlapping_batches_matches_full_load(
    spark, tangled_dir, tmp_path, warehouse
):
    responses = read_tables(tangled_dir)["rate_responses"]
    for batch_id, batch in enumerate(
        [responses[40:], responses[:25], responses[20:50]]
    ):
        daily_rates_df = rates.upsert_daily_rates(
            spark,
            write_tables(tmp_path / str(batch_id), rate_responses=batch),
            warehouse,
        )
    assert_same_rows(daily_rates_df, run_sql(tangled_dir, rates_sql.UPSERT_DAILY_RATES))
