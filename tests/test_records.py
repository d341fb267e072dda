"""Tests for parsing and validating inbound payloads. All payloads, including the corrupted ones, are synthetic."""

import calendar
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.parsing import json_members_sql
from ledgerloom.ingest import records as records_module
from ledgerloom.ingest.records import (
    validate_records,
    is_plainly_valid,
    parse_valid_rows,
)
from ledgerloom.schema import INBOUND_RECORDS, LOADABLE_TABLES, SALES_ORDERS
from tests.awkward import generate_edge_case_tables
from tests.support import CLOCK, at, create_df, record, values

ORDER = {"order_no": "A", "customer_id": "1"}


def get_validation_errors(spark, table_name, base_payload, column, raw_values):
    """Map each raw value to the validation error it causes in `column` of an otherwise valid payload."""
    records = [
        record(n, table_name, {**base_payload, column: value})
        for n, value in enumerate(raw_values)
    ]
    validated_df = validate_records(create_df(spark, INBOUND_RECORDS, records))
    return {
        raw_values[n]: error
        for n, error in values(validated_df, "record_id", F.get("faults", 0)["fault"])
    }


def parse_payload_members(spark, payloads):
    records_df = create_df(
        spark,
        INBOUND_RECORDS,
        [record(n, "any", payload) for n, payload in enumerate(payloads)],
    )
    parsed = records_df.selectExpr("record_id", json_members_sql("payload")).collect()
    return {payloads[n]: members for n, members in parsed}


def test_payload_must_be_single_well_formed_json_object(spark):
    payloads = [
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a":"1"}]',
        '{"a":"1"',
        '{"a":"1"}x',
        '{"a":"1"}]',
        "{}{}",
        "{},{}",
    ]
    payloads += [
        "{},{}]",
        "{'a':'1'}",
        '{"a":"1",}',
        '{a:"1"}',
        '{1:"a"}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\t"}',
        None,
    ]
    assert parse_payload_members(spark, payloads) == dict.fromkeys(payloads)


def test_non_string_values_are_parsed_as_raw_json_text(spark):
    expected = {
        " {} \n": {},
        '{"a":null,"b":true}': {"a": None, "b": "true"},
        '{"a":12345678.50,"b":1e3,"c":-0,"d":0.0000001}': {
            "a": "12345678.50",
            "b": "1e3",
            "c": "-0",
            "d": "0.0000001",
        },
        '{"a":{"b":[1,"x"]},"c":2.10}': {"a": '{"b":[1,"x"]}', "c": "2.10"},
        '{"a":"x\\": 5,",": 6,":"[7]"}': {"a": 'x": 5,', ": 6,": "[7]"},
        '{"\\u0061":"\\ud83d\\udce6"}': {"a": "📦"},
        '{"a":' + "9" * 2000 + "}": {"a": "9" * 2000},
        '{"a":"' + "\\n" * 50_000 + '","b":1}': {"a": "\n" * 50_000, "b": "1"},
    }
    assert parse_payload_members(spark, list(expected)) == expected


def test_nested_values_preserve_original_formatting(spark):
    nested = [
        "[1.50, 2]",
        "[ ]",
        "{\n\t}",
        '[1e3, {"b" : [[-0]]}]',
        '["]", "\\"}", "\\\\", "\\u00e9", "é📦"]',
    ]
    expected = {
        f'{{"a": {value} , "b":2.10,"c":{value}}}': {
            "a": value,
            "b": "2.10",
            "c": value,
        }
        for value in nested
    }
    assert parse_payload_members(spark, list(expected)) == expected


def test_max_length_applies_to_raw_text_of_nested_value(spark):
    max_length = next(
        field.max_length for field in SALES_ORDERS.fields if field.name == "order_no"
    )
    payloads = [
        f'{{"customer_id": "1", "order_no": [{" " * (length - 2)}]}}'
        for length in (max_length, max_length + 1)
    ]
    records = [record(n, "sales_orders", payload) for n, payload in enumerate(payloads)]
    validated_df = validate_records(create_df(spark, INBOUND_RECORDS, records))
    assert dict(values(validated_df, "record_id", "reason")) == {
        0: None,
        1: "order_no: too_long",
    }


def test_fuzzed_payload_rejection_matches_python_json_parser(spark):
    rng = random.Random(3)

    def fuzz_payload():
        chars = list(
            '{"a": "x1", "b": -12.5e1, "c": [1, {"d": null}], "e": "\\"", "f": true}'
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]":,0-.\\ ']
            )
        return "".join(chars)

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    parsed = parse_payload_members(spark, list({fuzz_payload() for _ in range(4000)}))
    assert {
        payload for payload, members in parsed.items() if members is not None
    } == set(filter(is_json_object, parsed))


def test_validates_integer_format_and_range(spark):
    expected = {
        "2147483647": None,
        "-2147483648": None,
        "0" * 40 + "7": None,
        "2147483648": "overflow",
        "9" * 50: "overflow",
        **dict.fromkeys(["", "+1", " 1", "1\n", "1.0", "1e2", "١", "-"], "unreadable"),
        None: "explicit_null",
    }
    assert (
        get_validation_errors(
            spark, "inventory", {"product_id": "1"}, "quantity", list(expected)
        )
        == expected
    )


def test_decimal_overflow_is_checked_after_rounding(spark):
    expected = {
        "999999999999.994": None,
        "0." + "4" * 60: None,
        "0" * 50 + "1.5": None,
        "999999999999.995": "overflow",
        "-999999999999.995": "overflow",
        **dict.fromkeys(["1.", ".5", "1,250.00", "NaN"], "unreadable"),
    }
    assert (
        get_validation_errors(
            spark, "sales_orders", ORDER, "total_amount", list(expected)
        )
        == expected
    )


def test_rejects_invalid_calendar_dates(spark):
    expected = {
        f"{year}-{month:02}-{day:02}": (
            None
            if 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
            else "unreadable"
        )
        for year in (1900, 2024, 2025)
        for month in range(14)
        for day in range(33)
    }
    invoice = {
        "invoice_no": "A",
        "order_id": "1",
        "issue_date": "2025-01-01",
        "amount": "1",
    }
    assert (
        get_validation_errors(spark, "invoices", invoice, "due_date", list(expected))
        == expected
    )


def test_timestamps_require_seconds_and_timezone(spark):
    valid = [
        "2024-02-29T23:59:59.999999Z",
        "2025-01-01T00:00:00-03:30",
        "2025-01-01T00:00:00+17:00",
    ]
    invalid = [
        "2025-01-01",
        "2025-01-01T00:00Z",
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00+0700",
    ]
    expected = {**dict.fromkeys(valid), **dict.fromkeys(invalid, "unreadable")}
    assert (
        get_validation_errors(
            spark, "sales_orders", ORDER, "order_date", list(expected)
        )
        == expected
    )


def test_lengths_count_code_points_and_allowed_values_require_exact_match(spark):
    assert get_validation_errors(
        spark, "sales_orders", ORDER, "currency", ["📦📦📦", "", "THB "]
    ) == {
        "📦📦📦": None,
        "": None,
        "THB ": "too_long",
    }
    invalid = ["Draft", "draft ", "", "draftconfirmed"]
    assert get_validation_errors(
        spark, "sales_orders", ORDER, "status", invalid
    ) == dict.fromkeys(invalid, "outside_domain")


def test_omitted_columns_use_defaults_and_provided_columns_are_cast(spark):
    payload = {
        **ORDER,
        "id": "9000000000",
        "order_date": "2025-06-23T06:00:00+07:00",
        "total_amount": "-1.005",
    }
    records_df = create_df(
        spark,
        INBOUND_RECORDS,
        [record(1, "sales_orders", ORDER), record(2, "sales_orders", payload)],
    )
    assert values(
        parse_valid_rows(records_df, SALES_ORDERS, "insert"), *SALES_ORDERS.columns
    ) == [
        (None, "A", 1, "confirmed", CLOCK, "THB", Decimal(0)),
        (
            9_000_000_000,
            "A",
            1,
            "confirmed",
            at("2025-06-22 23:00"),
            "THB",
            Decimal("-1.01"),
        ),
    ]


def test_reason_lists_all_validation_errors(spark):
    records = [
        record(1, "sales_orders", {"id": None, "customer_id": "x"}),
        record(2, "Sales_Orders", ORDER),
        record(3, "sales_orders", ORDER, "replace"),
    ]
    assert values(
        validate_records(create_df(spark, INBOUND_RECORDS, records)),
        "record_id",
        "verdict",
        "reason",
    ) == [
        (1, "invalid", "id: explicit_null; order_no: omitted; customer_id: unreadable"),
        (2, "malformed", "unknown table"),
        (3, "malformed", "unknown write mode"),
    ]


def test_fast_path_matches_full_validation(spark, monkeypatch):
    records_df = create_df(
        spark, INBOUND_RECORDS, generate_edge_case_tables(seed=2)["inbound_records"]
    )
    assert records_df.filter(is_plainly_valid()).count() > 100
    columns = ["record_id", "verdict", "reason", F.col("members").cast("string")]
    fast_path_rows = values(validate_records(records_df), *columns)
    monkeypatch.setattr(records_module, "is_plainly_valid", lambda: F.lit(False))
    assert values(validate_records(records_df), *columns) == fast_path_rows


def test_shared_column_names_have_same_type_across_loadable_tables():
    fields = {
        (field.name, field.type) for table in LOADABLE_TABLES for field in table.fields
    }
    assert len(fields) == len(dict(fields))
