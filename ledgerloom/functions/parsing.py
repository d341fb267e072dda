"""Strict parsers for JSON objects and typed values, as Spark SQL expressions.

Spark's built-in parsers are lenient: they trim whitespace, accept partial dates and ignore content after a
JSON value. These expressions accept exactly one format per type and never raise on invalid input.
"""

_YEAR = r"(?!0000)[0-9]{4}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
_FRACTION = r"(?:\.[0-9]+)?"

# Accepted format for each non-string type.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": rf"-?[0-9]+{_FRACTION}",
    "boolean": r"true|false",
    "date": rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}",
    "timestamp": rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_TIME}(?:Z|[+-]{_HOUR_MINUTE})",
}
_NUMERIC_TYPES = ("int", "bigint", "decimal")

# Stricter patterns that only match in-range values: fewer digits than the limit, and dates valid in every year.
_SAFE_DATE = rf"{_YEAR}-(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_SAFE_TYPE_PATTERNS = {
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
    "boolean": _TYPE_PATTERNS["boolean"],
    "date": _SAFE_DATE,
    "timestamp": rf"{_SAFE_DATE}{_TIME}(?:Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9])",
}

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the next unquoted numeric value, resuming from the previous match and skipping string literals.
_NEXT_BARE_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*[,}}\]])'
)
_NESTED_VALUE = r'"\s*:\s*[\[{]'
# Matches a single bracket or the content between two. Brackets inside strings are treated as content.
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_JSON_STRING})++'


def json_members_sql(expr: str) -> str:
    """Build SQL that parses a JSON object into a string map, or null unless the input is one complete object.

    JSON nulls become null values, and all other non-string values keep their original JSON text.
    Numbers, arrays and objects are quoted before parsing, because Spark would otherwise reformat them.
    """
    is_object = (
        f"{_parse_single_object_sql(_quote_numbers_sql(expr), expr)} IS NOT NULL"
    )
    flat_expr = f"CASE WHEN {expr} NOT RLIKE r'{_NESTED_VALUE}' THEN {expr} WHEN {is_object} THEN {_stringify_nested_sql(expr)} END"
    return _parse_single_object_sql(_quote_numbers_sql(flat_expr), expr)


def _quote_numbers_sql(expr: str) -> str:
    return f"""regexp_replace({expr}, r'{_NEXT_BARE_NUMBER}', '$1"$2"')"""


def _stringify_nested_sql(expr: str) -> str:
    """Build SQL that encodes each nested array or object in a well-formed JSON object as a JSON string."""
    depth = "so_far.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
    as_string = "btrim(to_json(array(so_far.nested || token)), '[]')"
    return f"""aggregate(
        regexp_extract_all({expr}, r'{_BRACKET_OR_CONTENT}', 0),
        named_struct('depth', 0, 'flat', '', 'nested', ''),
        (so_far, token) -> named_struct(
            'depth', {depth},
            'flat', if({depth} > 1, so_far.flat, so_far.flat || if(so_far.depth > 1, {as_string}, token)),
            'nested', if({depth} > 1, so_far.nested || token, '')
        )
    ).flat"""


def _parse_single_object_sql(expr: str, original_expr: str) -> str:
    """Build SQL that parses ``[input, sentinel]``. The sentinel is second only if the input is a single object."""
    sentinel = f"CAST(xxhash64({original_expr}) AS string)"
    wrapped = f"""'[' || {expr} || ',{{"end":"' || {sentinel} || '"}}]'"""
    parsed = (
        f"from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    return f"transform(array({parsed}), parts -> if(get(parts, 1)['end'] = {sentinel}, get(parts, 0), NULL))[0]"


def type_error_sql(expr: str, sql_type: str) -> str:
    """Build SQL that type-checks a non-null string, yielding ``unreadable``, ``overflow`` or null if valid."""
    base_type = sql_type.partition("(")[0]
    return f"""CASE
        WHEN {expr} NOT RLIKE r'\\A(?:{_TYPE_PATTERNS[base_type]})\\z' THEN 'unreadable'
        WHEN try_cast({expr} AS {sql_type}) IS NULL THEN '{"overflow" if base_type in _NUMERIC_TYPES else "unreadable"}'
    END"""


def get_safe_pattern(sql_type: str) -> str:
    """Return a regex for strings guaranteed to be valid for ``sql_type``. Values near its limits do not match."""
    if sql_type.startswith("decimal"):
        precision, scale = map(
            int, sql_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return rf"-?[0-9]{{1,{precision - scale - 1}}}{_FRACTION}"
    return _SAFE_TYPE_PATTERNS[sql_type]
