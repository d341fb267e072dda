"""Parse inbound records and validate them against the schema of their target table.

A record is *malformed* if its table is not loadable, its write mode is unknown, or its payload is not a single
JSON object. Otherwise it is *invalid* if any column fails validation, and *valid* if none does. The errors are:

- ``omitted``: a required column without a default is missing;
- ``explicit_null``: a required column is explicitly null, so no default applies;
- ``unreadable``: the value cannot be parsed as its type;
- ``overflow``: a number is too large for its type, after rounding;
- ``too_long``: a string exceeds its maximum length in code points;
- ``outside_domain``: the value is not one of the allowed values.
"""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import (
    json_members_sql,
    get_safe_pattern,
    type_error_sql,
)
from ledgerloom.schema import INBOUND_RECORDS, LOADABLE_TABLES, NOW, Field, Table

WRITE_MODES = ("insert", "upsert")
REQUIRED_ERRORS = ("omitted", "explicit_null")
TYPE_ERRORS = ("unreadable", "overflow", "too_long")
DOMAIN_ERRORS = ("outside_domain",)

_RULE_TYPE = "struct<name string, type string, max_length int, domain array<string>, required boolean, must_be_sent boolean>"
_PARSED_TYPES = sorted(
    {field.type for table in LOADABLE_TABLES for field in table.fields} - {"string"}
)

_MALFORMED_REASON_SQL = f"""CASE
    WHEN table_name NOT IN {tuple(table.name for table in LOADABLE_TABLES)} THEN 'unknown table'
    WHEN write_mode NOT IN {WRITE_MODES} THEN 'unknown write mode'
    WHEN members IS NULL THEN 'payload is not a JSON object'
END"""
_COLUMN_ERROR_SQL = f"""CASE
    WHEN value IS NULL AND map_contains_key(members, rule.name) THEN if(rule.required, 'explicit_null', NULL)
    WHEN value IS NULL THEN if(rule.must_be_sent, 'omitted', NULL)
    WHEN rule.domain IS NOT NULL THEN if(array_contains(rule.domain, value), NULL, 'outside_domain')
    WHEN rule.type = 'string' THEN if(length(value) > rule.max_length, 'too_long', NULL)
    {" ".join(f"WHEN rule.type = '{name}' THEN {type_error_sql('value', name)}" for name in _PARSED_TYPES)}
END"""
_VALIDATION_ERRORS_SQL = f"""filter(
    zip_with(
        rules,
        transform(rules, rule -> members[rule.name]),
        (rule, value) -> named_struct('column_name', rule.name, 'fault', {_COLUMN_ERROR_SQL}, 'value', value)
    ),
    checked -> checked.fault IS NOT NULL
)"""
_VALIDATION_STATUS_SQL = "CASE WHEN defect IS NOT NULL THEN 'malformed' WHEN size(faults) > 0 THEN 'invalid' ELSE 'valid' END"
_REASON_SQL = "if(size(faults) > 0, array_join(transform(faults, f -> f.column_name || ': ' || f.fault), '; '), defect)"


def filter_records(records: DataFrame, table: Table, write_mode: str) -> DataFrame:
    """Return the records for the given table and write mode."""
    return records.filter(
        (F.col("table_name") == table.name) & (F.col("write_mode") == write_mode)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate records for any mix of tables in a single pass, without a shuffle.

    Adds ``members`` (the payload as a string map), ``faults`` (``column_name``, ``fault`` and ``value``
    of each failing column), ``verdict`` (valid, invalid or malformed) and ``reason`` (null if valid).
    Redelivered records are not deduplicated.
    """
    members_sql = f"if(plain, from_json(payload, 'map<string,string>'), {json_members_sql('payload')})"
    result_sql = f"struct(members, if(plain OR defect IS NOT NULL, array(), {_VALIDATION_ERRORS_SQL}) AS faults, defect)"
    return (
        records.withColumn("plain", is_plainly_valid())
        .selectExpr(
            "*",
            f"{members_sql} AS members",
            f"if(plain, NULL, {_rules_sql()}) AS rules",
        )
        .withColumn("defect", F.expr(_MALFORMED_REASON_SQL))
        # The generator blocks predicate pushdown, which would re-parse the payload for each filter.
        .selectExpr(*INBOUND_RECORDS.columns, f"inline(array({result_sql}))")
        .selectExpr(
            "* EXCEPT (defect)",
            f"{_VALIDATION_STATUS_SQL} AS verdict",
            f"{_REASON_SQL} AS reason",
        )
    )


def is_plainly_valid() -> Column:
    """Return whether a single regex match proves a record valid, which is the case for most records.

    This is only a fast path: other payloads are validated column by column, at several times the cost.
    """
    cases = (
        f"WHEN '{table.name}' THEN payload RLIKE r'{_build_safe_payload_pattern(table)}'"
        for table in LOADABLE_TABLES
    )
    return F.expr(
        f"write_mode IN {WRITE_MODES} AND CASE table_name {' '.join(cases)} END IS TRUE"
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return malformed and invalid records with their validation results. Fast-path matches are never parsed."""
    return validate_records(records.filter(~is_plainly_valid())).filter(
        "verdict <> 'valid'"
    )


def typed_value_sql(field: Field) -> str:
    """Build SQL that casts a valid record's field, using its default if omitted. ``NOW`` maps to ``received_at``."""
    cast_sql = f"try_cast(members['{field.name}'] AS {field.type})"
    if field.default is None:
        return cast_sql
    return f"coalesce({cast_sql}, CAST({'received_at' if field.default is NOW else repr(field.default)} AS {field.type}))"


def to_typed_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid records as ``record_id``, ``received_at`` and typed columns. An omitted id is null."""
    valid = validated.filter(f"table_name = '{table.name}' AND verdict = 'valid'")
    columns = [f"{typed_value_sql(field)} AS {field.name}" for field in table.fields]
    return valid.selectExpr("record_id", "received_at", *columns)


def parse_valid_rows(records: DataFrame, table: Table, write_mode: str) -> DataFrame:
    """Parse the valid records for a table and write mode into typed rows, without deduplicating."""
    return to_typed_rows(
        validate_records(filter_records(records, table, write_mode)), table
    )


def extract_all_ids(records: DataFrame) -> DataFrame:
    """Return every primary or foreign key ``id`` in the records, valid or not, with its owning ``table_name``."""

    def ids_sql(table: Table) -> str:
        table_by_column = {
            "id": table.name,
            **{field.name: field.references for field in table.foreign_keys},
        }
        return ", ".join(
            f"'{table_name}', try_cast(members['{column}'] AS bigint)"
            for column, table_name in table_by_column.items()
        )

    cases = " ".join(
        f"WHEN '{table.name}' THEN map({ids_sql(table)})" for table in LOADABLE_TABLES
    )
    return (
        validate_records(records)
        .selectExpr(f"explode(CASE table_name {cases} END) AS (table_name, id)")
        .dropna()
    )


def _build_safe_payload_pattern(table: Table) -> str:
    """Build a regex for a flat JSON object of declared columns only, each a known-valid string without escapes."""

    def value_pattern(field: Field) -> str:
        if field.domain:
            return "|".join(map(re.escape, field.domain))
        return (
            rf'[^"\\\x00-\x1f]{{0,{field.max_length}}}+'
            if field.type == "string"
            else get_safe_pattern(field.type)
        )

    required_lookaheads = "".join(
        f'(?=.*?"{field.name}":)' for field in table.fields if field.must_be_sent
    )
    member_pattern = "|".join(
        f'{field.name}": ?"(?:{value_pattern(field)})' for field in table.fields
    )
    return rf'\A{required_lookaheads}\{{(?:"(?:{member_pattern})"(?:, ?(?=")|(?=\}})))++\}}\z'


def _rules_sql() -> str:
    """Build SQL that looks up the column validation rules for a record's table in a constant map."""
    attributes = ("name", "type", "max_length", "domain", "required", "must_be_sent")
    rules = {
        table.name: [
            {name: getattr(field, name) for name in attributes}
            for field in table.fields
        ]
        for table in LOADABLE_TABLES
    }
    return f"from_json('{json.dumps(rules)}', 'map<string, array<{_RULE_TYPE}>>')[table_name]"
